"""Loading of published tokenizer vocabularies. Files are read on the driver and shipped with the tasks."""

import os
from pathlib import Path

MAX_VOCABULARY_BYTES = 64 * 2**20


def read_vocabulary(name: str | os.PathLike[str]) -> bytes:
    """Return the contents of a vocabulary file. Relative paths are resolved against ``TOKENIZER_DIR``."""
    path = Path(os.environ.get("TOKENIZER_DIR", "")) / name
    if not path.is_file():
        raise FileNotFoundError(
            f"No vocabulary at {path}; give its whole path, or its folder as TOKENIZER_DIR"
        )
    if path.stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is too large for a vocabulary")
    return path.read_bytes()
