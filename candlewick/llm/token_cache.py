"""Encoding whole texts by way of the chunks between spaces, which repeat often."""

from __future__ import annotations

from collections.abc import Callable

from pyspark import Broadcast, SparkContext


class ChunkIds(dict):
    """Token ids of `` chunk`` by chunk, worked out on first use.

    A split pattern that lets one space lead the next word always cuts before
    a single space between two other characters, so such chunks can be
    encoded one by one. A chunk that is empty or has white space at an end
    gives None: its text has to be encoded in one go.
    """

    def __init__(self, encode: Callable[[str], bytes], most: int = 500_000):
        super().__init__()
        self.encode, self.most = encode, most

    def __missing__(self, chunk: str) -> bytes | None:
        if len(self) >= self.most:
            self.clear()
        apart = chunk and not chunk[0].isspace() and not chunk[-1].isspace()
        self[chunk] = ids = self.encode(" " + chunk) if apart else None
        return ids

    def of_text(self, text: str) -> bytes:
        """The ids of a whole text as little-endian unsigned 32-bit integers."""
        first, *rest = text.split(" ")
        parts = list(map(self.__getitem__, rest))
        if None in parts or first[-1:].isspace():
            return self.encode(text)
        return self.encode(first) + b"".join(parts)


def share_file(context: SparkContext, data: bytes) -> Broadcast:
    """A vocabulary file (a few MB, whatever the input) for the tasks of a job."""
    return context.broadcast({"file": data})


def built_once(shared: Broadcast, build: Callable[[bytes], object]):
    """What ``build`` makes of a shared file, kept for the later tasks of the same Python worker."""
    state = shared.value
    if "built" not in state:
        state["built"] = build(state["file"])
    return state["built"]
