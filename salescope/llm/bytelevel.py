"""How byte-level vocabularies write bytes as characters."""

from __future__ import annotations

# Printable characters stand for their own byte, characters from 256 on for the other
# bytes in order.
PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE = {chr(b): b for b in PRINTABLE} | {
    chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in PRINTABLE)}
