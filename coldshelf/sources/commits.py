"""A commit log of numbered files that track the contents of a stored table."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from itertools import takewhile

from coldshelf.sources.storage import Location


@dataclass(frozen=True)
class Segment:
    """The output folder of a single write, excluding files that have since been ``replaced``."""

    name: str
    schema: str
    row_count: int
    batch: str | None = None
    replaced: tuple[str, ...] = ()

    @classmethod
    def from_stored(cls, payload: dict) -> Segment:
        return cls(**{**payload, "replaced": tuple(payload.get("replaced", ()))})


@dataclass(frozen=True)
class Commit:
    """A table snapshot: its ``origin`` minus the ``replaced`` files, plus its segments."""

    number: int = 0
    origin: str | None = None
    replaced: tuple[str, ...] = ()
    segments: tuple[Segment, ...] = ()
    batches: tuple[str, ...] = ()
    definition: str | None = None


class CommitLog:
    """A log that stores commit ``n`` as a delta against ``n`` with its lowest set bit cleared.

    Loading any commit therefore reads a logarithmic number of files, and commit files stay small
    even for long-running streams.
    """

    def __init__(self, folder: Location, first: Commit):
        self._folder = folder
        self._first = first
        self._known: Commit | None = None

    def latest(self) -> Commit:
        if self._known is None:
            file_names = self._folder.names()
            self._known = self._load(
                int(file_names[-1].removesuffix(".json")) if file_names else 0
            )
        while self._file(self._known.number + 1).exists():
            self._known = self._load(self._known.number + 1)
        return self._known

    def publish(self, snapshot: Commit) -> None:
        """Publish ``snapshot`` as commit ``snapshot.number + 1``. Fails if that commit exists."""
        snapshot = replace(snapshot, number=snapshot.number + 1)
        base = self._load(snapshot.number & (snapshot.number - 1))
        prefix_lengths = [
            _common_prefix_length(base.segments, snapshot.segments),
            _common_prefix_length(base.batches, snapshot.batches),
        ]
        segments = snapshot.segments[prefix_lengths[0] :]
        batches = snapshot.batches[prefix_lengths[1] :]
        delta = asdict(replace(snapshot, segments=segments, batches=batches))
        self._file(snapshot.number).publish_text(
            json.dumps({**delta, "shared": prefix_lengths})
        )
        self._known = snapshot

    def _load(self, number: int) -> Commit:
        if number == 0:
            return self._first
        if self._known and self._known.number == number:
            return self._known
        payload = json.loads(self._file(number).read_text())
        shared_segment_count, shared_batch_count = payload.get("shared", (0, 0))
        base = self._load(
            number & (number - 1) if shared_segment_count or shared_batch_count else 0
        )
        return Commit(
            number,
            payload["origin"],
            tuple(payload.get("replaced", ())),
            (
                *base.segments[:shared_segment_count],
                *map(Segment.from_stored, payload["segments"]),
            ),
            (*base.batches[:shared_batch_count], *payload["batches"]),
            payload.get("definition"),
        )

    def _file(self, number: int) -> Location:
        return self._folder / f"{number:08d}.json"


def _common_prefix_length(old: Sequence, new: Sequence) -> int:
    return sum(
        1
        for _ in takewhile(lambda pair: pair[0] == pair[1], zip(old, new, strict=False))
    )
