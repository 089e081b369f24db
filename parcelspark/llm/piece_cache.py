"""Worker-side caches from a piece of text to what a tokenizer makes of it."""

from __future__ import annotations

from collections.abc import Callable, Mapping

#: Last Latin letter before the phonetic extensions: below it, a letter next to
#: a comma or full stop is always a pre-token of its own, in any Unicode version.
_LATIN_END = "ɐ"


class PieceCache(dict):
    """Piece -> result, filled on the first use of a piece.

    ``known`` entries stay for good; the others are dropped when more than
    ``limit`` have gathered, so a worker's memory is bounded.  A word ending in
    a comma or full stop is made from its two parts, which spares the tokenizer.
    With ``fold_case`` an upper-case Latin word shares the lower-case entry.
    """

    def __init__(self, encode: Callable, known: Mapping | None = None, limit: int = 800_000,
                 fold_case: bool = False):
        super().__init__(known or {})
        self.encode, self.known, self.limit, self.fold_case = encode, known or {}, limit, fold_case

    def __missing__(self, piece: str):
        # In lower case a letter can end in a mark, which tokenizers join to the sign after it.
        if len(piece) > 1 and piece[-1] in ".," and piece[-2] < _LATIN_END and piece[-2].lower().isalpha():
            result = self[piece[:-1]] + self[piece[-1]]
        elif self.fold_case and "<|" not in piece and max(piece, default="") < _LATIN_END and piece != piece.lower():
            result = self[piece.lower()]
        else:
            result = self.encode(piece)
        if len(piece) <= 64:
            self.make_room()
            self[piece] = result
        return result

    def make_room(self) -> None:
        if len(self) > len(self.known) + self.limit:
            self.clear()
            self.update(self.known)

    def new_words(self, pieces: list[str]) -> list[str]:
        """The plain Latin words of ``pieces`` that are not in the cache yet."""
        words = {piece.rstrip(".,").lower() for piece in set(pieces) if piece not in self}
        return [w for w in words if w.isalpha() and len(w) <= 64 and max(w) < _LATIN_END and w not in self]
