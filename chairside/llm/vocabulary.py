"""Turn the words of many texts into integer ids, working out each distinct word once."""

from __future__ import annotations

from collections.abc import Callable, Iterable


class WordIds:
    """Ids of whole texts through a memo of their words.

    ``split`` gives a text's words and ``encode`` maps a list of words to the 32-bit ids of
    each, as bytes. The memo is emptied when its words exceed ``most_bytes``, which bounds memory
    and changes no result.
    """

    def __init__(
        self, encode: Callable[[list[bytes]], Iterable[bytes]],
        split: Callable[[bytes], list[bytes]] = bytes.split, most_bytes: int = 16_000_000,
    ):
        self.encode, self.split, self.most_bytes, self.known, self.size = encode, split, most_bytes, {}, 0

    def __call__(self, texts: list[bytes | None], together: int = 256) -> Iterable[bytes]:
        """The ids of each text; ``together`` texts are looked up at once. NULL counts as empty."""
        known = self.known
        for i in range(0, len(texts), together):
            words = [self.split(t or b"") for t in texts[i : i + together]]
            if new := [w for w in set().union(*words) if w not in known]:
                known.update(zip(new, self.encode(new), strict=True))
                self.size += sum(map(len, new)) + 16 * len(new)
            for own in words:
                yield b"".join(map(known.__getitem__, own))
            if self.size > self.most_bytes:
                known.clear()
                self.size = 0
