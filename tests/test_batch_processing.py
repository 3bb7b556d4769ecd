"""Test that batched text processing exactly matches the native Spark expression."""

import random
import sys

from pyspark.sql.functions import col

from shelfrank.functions import stemming
from shelfrank.functions.text import process_in_batches, process_text
from shelfrank.sources.reports import create_small_dataframe
from tests import naive


def test_batch_processing_matches_native_expression(spark, configure):
    rng = random.Random(0)
    suffixes = [*stemming.STEP_1A, *stemming.STEP_2, *stemming.STEP_3, *stemming.STEP_4]
    spaces = [chr(code) for code in range(sys.maxunicode) if chr(code).isspace()]
    # Build synthetic texts from edge-case characters and the suffixes the stemmer handles.
    parts = [
        *"aeyybstlY_#!2.-/'İKß😀\0᠎​﻿",
        "ed",
        "ing",
        "eed",
        " in",
        "&nbsp;",
        *suffixes,
        *" " * 20,
    ]
    texts = [
        "".join(rng.choices(parts + spaces[::3], k=rng.randrange(25)))
        for _ in range(3_000)
    ]
    texts += (
        [None] * 90
        + [""] * 90
        + [f"{space}cats{space}{space}dogs{space}" for space in spaces]
        + spaces
    )
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 40)
    df = create_small_dataframe(spark, ((text,) for text in texts), "text string")
    text_col = col("text")
    batched, native = zip(
        *df.select(process_in_batches(text_col), process_text(text_col)).collect()
    )
    assert batched == native and len(batched) == len(texts)


def test_stem_list_matches_reference_porter_stemmer():
    tokens = [
        "",
        "y",
        "yyy",
        "as",
        "caresses",
        "hopping",
        "",
        "relational",
        "sky",
        "agreed",
        "controlling",
        "",
    ]
    assert stemming.stem_list(tokens) == list(map(naive.porter_stem, tokens))
    assert stemming.stem_list([]) == []
