"""Helpers for reading tokenizer files and building token id columns in packed or array format."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import Ragged

TOKEN_DTYPE = np.dtype("<u4")


def read_tokenizer_file(path: str) -> str:
    """Read a tokenizer file. A relative path is resolved against ``$TOKENIZER_DIR``, if set."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), path).read_text(encoding="utf-8")


def token_ids_type(packed: bool) -> str:
    """Return the Spark type for token ids: binary (little-endian uint32) if ``packed``, otherwise an array."""
    return "binary" if packed else "array<int>"


def token_ids_column(ids: Ragged, packed: bool) -> pa.Array:
    """Convert token ids to an Arrow column matching :func:`token_ids_type`."""
    return (
        Ragged(ids.values.astype(TOKEN_DTYPE, copy=False), ids.offsets).as_bytes()
        if packed
        else ids.as_lists("i4")
    )
