"""Load vocabulary files for public tokenizers."""

import os
from pathlib import Path

TOKENIZER_DIR_VARIABLE = "TOKENIZER_DIR"


def read_vocabulary(path: str | None, default_name: str) -> bytes:
    """Read the vocabulary at ``path``, defaulting to ``default_name`` in the ``TOKENIZER_DIR`` directory.

    The file is read on the driver and shipped with the job, so executors do not need a local copy.
    """
    if path is None and TOKENIZER_DIR_VARIABLE not in os.environ:
        raise ValueError(
            f"give the path of {default_name} or set {TOKENIZER_DIR_VARIABLE} to its folder"
        )
    return Path(
        path or Path(os.environ[TOKENIZER_DIR_VARIABLE], default_name)
    ).read_bytes()
