"""The normal quantile function as a SQL expression, since Spark has no built-in for it."""

from functools import reduce

# Numerator and denominator coefficients, highest power first, of the three rational approximations
# in Wichura, "Algorithm AS 241" (1988). They are accurate to about sixteen digits.
_CENTRAL_COEFFS = (
    """2509.0809287301227 33430.57558358813 67265.7709270087 45921.95393154987
    13731.69376550946 1971.5909503065513 133.14166789178438 3.3871328727963665""",
    """5226.495278852854 28729.085735721943 39307.89580009271 21213.794301586597
    5394.196021424751 687.1870074920579 42.31333070160091 1.0""",
)
_TAIL_COEFFS = (
    """0.0007745450142783414 0.022723844989269184 0.2417807251774506 1.2704582524523684
    3.6478483247632045 5.769497221460691 4.630337846156546 1.4234371107496835""",
    """1.0507500716444169e-09 0.0005475938084995345 0.015198666563616457 0.14810397642748008
    0.6897673349851 1.6763848301838038 2.053191626637759 1.0""",
)
_FAR_TAIL_COEFFS = (
    """2.0103343992922881e-07 2.7115555687434876e-05 0.0012426609473880784 0.026532189526576124
    0.29656057182850487 1.7848265399172913 5.463784911164114 6.657904643501103""",
    """2.0442631033899397e-15 1.421511758316446e-07 1.8463183175100548e-05 0.0007868691311456133
    0.014875361290850615 0.1369298809227358 0.599832206555888 1.0""",
)


def normal_isf(probability: str) -> str:
    """Return the z-score for an upper-tail probability <= 0.5 (inverse survival function)."""
    r = f"sqrt(-ln({probability}))"
    q = f"(0.5D - {probability})"
    central = _rational_function(_CENTRAL_COEFFS, f"0.180625D - {q} * {q}")
    return f"""CASE
        WHEN {q} <= 0.425D THEN {q} * {central}
        WHEN {r} <= 5 THEN {_rational_function(_TAIL_COEFFS, f"{r} - 1.6D")}
        ELSE {_rational_function(_FAR_TAIL_COEFFS, f"{r} - 5")}
    END"""


def _rational_function(polynomials: tuple[str, str], x: str) -> str:
    def horner(coefficients: str) -> str:
        terms = (f"{coefficient}D" for coefficient in coefficients.split())
        return reduce(lambda acc, term: f"({acc} * ({x}) + {term})", terms)

    return " / ".join(map(horner, polynomials))
