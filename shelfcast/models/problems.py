"""Accumulator for reporting model fitting problems from executors to the driver."""

import logging

from pyspark import AccumulatorParam, TaskContext

log = logging.getLogger(__name__)

_NAMED_SERIES = 100


class FitProblemsAccumulatorParam(AccumulatorParam):
    """Merge ``(count, messages)`` pairs and log new problems on the driver as each task completes.

    All problems are counted, but only the first 100 messages are kept.
    """

    def zero(self, value: tuple[int, list[str]]) -> tuple[int, list[str]]:
        return 0, []

    def addInPlace(
        self, acc: tuple[int, list[str]], update: tuple[int, list[str]]
    ) -> tuple[int, list[str]]:
        count = acc[0] + update[0]
        messages = (acc[1] + update[1])[:_NAMED_SERIES]
        if update[0] and TaskContext.get() is None:
            new_messages = "".join(
                f"; {message}" for message in messages[len(acc[1]) :]
            )
            log.warning("%d series have had problems so far%s", count, new_messages)
        return count, messages
