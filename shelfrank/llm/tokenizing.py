"""Tokenizer configuration and batched document encoding for Spark tasks."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shelfrank.llm.kernels.buffers import rebatch_by_bytes
from shelfrank.llm.kernels.encoding import CachingEncoder

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

_MAX_BATCH_BYTES = 3 << 20


class EncodedBatch(NamedTuple):
    """A batch of tokenized documents: their doc_ids, a flat array of token ids, and each document's offset into it."""

    doc_ids: pa.Array
    ids: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class TokenizerConfig:
    """A tokenizer definition in the JSON format of the `tokenizers` library, and the end-of-document token id."""

    definition: str
    end_id: int

    @classmethod
    def from_file(
        cls, filename: str, end_id: int, directory: str | None = None
    ) -> TokenizerConfig:
        """Load a tokenizer from `directory` on the submitting machine, defaulting to $TOKENIZER_DIR."""
        return cls(
            Path(directory or os.environ[TOKENIZER_DIR_ENV_VAR], filename).read_text(
                encoding="utf-8"
            ),
            end_id,
        )

    def id_limit(self) -> int:
        """Return an exclusive upper bound on the token ids."""
        return max(CachingEncoder(self.definition).id_limit, self.end_id + 1)

    def encode(self, batches: Iterable[pa.RecordBatch]) -> Iterator[EncodedBatch]:
        """Encode a partition's documents (doc_id, text) in order, a few megabytes at a time."""
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = None
        for table in rebatch_by_bytes(batches, "text", _MAX_BATCH_BYTES):
            encoder = encoder or CachingEncoder(self.definition)
            yield EncodedBatch(
                table["doc_id"].combine_chunks(),
                *encoder.encode(table["text"], self.end_id),
            )
