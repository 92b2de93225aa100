"""Read the vocabulary files of public tokenizers."""

import json
import os
from pathlib import Path

# Byte-level vocabularies map these bytes to themselves and the rest to code points from U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = [byte for byte in range(0x100) if byte not in _PRINTABLE]
_TO_LATIN_1 = dict(enumerate(_UNPRINTABLE, start=0x100))


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"pass the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(tokenizer_dir, name)


def read_tokenizer(path: str) -> dict:
    """Parse a ``tokenizer.json``. The file only needs to exist on the driver."""
    return json.loads(Path(path).read_text(encoding="utf-8"))


def token_bytes(token: str) -> bytes:
    """Decode a byte-level vocabulary token to its raw bytes."""
    return token.translate(_TO_LATIN_1).encode("latin-1")
