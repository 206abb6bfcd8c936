"""Process a large backlog in steps made up of complete deliveries.

Spark can limit a micro-batch only at file granularity, which would split deliveries and misalign the logs. A job
therefore reads all pending input and writes an oversized micro-batch as several batches, each with its own ID.
The step plan is persisted before the first write, so a retry resumes with the same steps.
"""

import json
from collections.abc import Iterator, Mapping

from touchline.folders import Folder


def split_into_steps(
    delivery_sizes: Mapping[int, int], max_size: float
) -> list[list[int]]:
    """Group consecutive deliveries into steps of at most ``max_size``. An oversized delivery gets its own step."""
    steps, step_size = [], 0
    for end_seq, size in sorted(delivery_sizes.items()):
        if not steps or step_size + size > max_size:
            steps.append([])
            step_size = 0
        steps[-1].append(end_seq)
        step_size += size
    return steps


class BacklogStore:
    """Persists the step plan and progress of each split micro-batch, keyed by Spark's micro-batch number."""

    def __init__(self, folder: Folder):
        self._plans = folder.child("plans")
        self._finished = folder.child("finished")
        batch_numbers = filter(str.isdigit, self._plans.names())
        self._steps = {
            int(number): json.loads(self._plans.read_text(number))
            for number in batch_numbers
        }

    def __contains__(self, number: int) -> bool:
        return number in self._steps

    def add(self, number: int, steps: list[list[int]]) -> None:
        """Persist the step plan for a micro-batch."""
        self._plans.write_text(str(number), json.dumps(steps))
        self._steps[number] = steps

    def batches_before(self, number: int) -> int:
        """Count the output batches of all earlier micro-batches."""
        return number + sum(
            len(steps) - 1
            for batch_number, steps in self._steps.items()
            if batch_number < number
        )

    def remaining(self, number: int) -> Iterator[tuple[int, list[int]]]:
        """Yield the index and delivery end ``seq`` values of each unfinished step."""
        return (
            (i, end_seqs)
            for i, end_seqs in enumerate(self._steps[number])
            if not self._finished.has(f"{number}-{i}")
        )

    def finish(self, number: int, step_index: int) -> None:
        """Mark a step as fully written."""
        self._finished.write_text(f"{number}-{step_index}", "")
