"""Fault injection for failing a job at a chosen point in a commit."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest

from oddsguard.sources.files import Folder

# The first file move commits a change; subsequent moves put its files in their final locations.
BEFORE_COMMIT, AFTER_COMMIT, AMONG_MOVES = range(3)

_INJECTED_FAILURE_MESSAGE = "stopped on purpose"


@contextmanager
def stopped(folder: Folder, after_moves: int = BEFORE_COMMIT) -> Iterator[None]:
    """Inject a failure after `after_moves` file moves in `folder`, and assert that the block raises it."""
    original_move, move_counter = Folder.move, count()

    def move_or_fail(self: Folder, source: str, target: str) -> bool:
        if self.path == folder.path and next(move_counter) >= after_moves:
            raise OSError(_INJECTED_FAILURE_MESSAGE)
        return original_move(self, source, target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=_INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(Folder, "move", move_or_fail)
        yield
