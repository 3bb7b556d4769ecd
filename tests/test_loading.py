"""Test ingestion of file deliveries and plain CSV files against Python's built-in CSV reader."""

import os
import subprocess
import sys
from collections import Counter

import pytest

from shelfrank.cli import main
from shelfrank.plans import loading
from shelfrank.plans.workspace import Workspace
from shelfrank.sources.dataset import CSV_ENCODING_KEY, CSV_MULTI_LINE_KEY, read_csv
from shelfrank.sources.reports import to_markdown_table, create_small_dataframe
from shelfrank.sources.schemas import (
    ATTRIBUTES,
    DELIVERIES,
    DESCRIPTIONS,
    JUDGEMENTS,
    STOP_WORDS,
    DESCRIPTION_UPDATES,
)
from tests import naive
from tests.compare import assert_rows
from tests.made_up import BRAND_ATTRIBUTE, read_rows

FIELD_TYPE_CODES = {"train": "IIssN", "product_descriptions": "Is", "attributes": "iss"}


def parse_expected_records(data_dir, dataset):
    return [
        (file_id, record)
        for file_id, name, encoding, content in read_rows(data_dir, DELIVERIES)
        if name == dataset
        for record in naive.parse_csv_records(
            content, encoding, FIELD_TYPE_CODES[dataset]
        )
    ]


def get_expected_valid_records(data_dir, dataset):
    return [
        (file_id, *record)
        for file_id, record in parse_expected_records(data_dir, dataset)
        if isinstance(record, tuple)
    ]


@pytest.mark.parametrize(
    ("job", "dataset"),
    [
        (loading.load_judgement_files, "train"),
        (loading.load_description_files, "product_descriptions"),
        (loading.load_attribute_files, "attributes"),
    ],
)
def test_valid_records_are_cast_to_schema(spark, shop, job, dataset):
    assert_rows(job(spark, shop).toArrow(), get_expected_valid_records(shop, dataset))


def test_load_report_counts_every_record(spark, shop):
    counts = Counter(
        (file_id, record if isinstance(record, str) else "good")
        for dataset in FIELD_TYPE_CODES
        for file_id, record in parse_expected_records(shop, dataset)
    )
    expected = [
        (file_id, name, "loaded" if name in FIELD_TYPE_CODES else "skipped")
        + tuple(
            counts[file_id, status] for status in ("good", "wrong_width", "bad_number")
        )
        for file_id, name, _, _ in read_rows(shop, DELIVERIES)
    ]
    assert_rows(loading.csv_load_report(spark, shop).toArrow(), expected)


def test_duplicate_join_keys_fan_out_merged_rows(spark, shop):
    descriptions = get_expected_valid_records(shop, "product_descriptions")
    attributes = get_expected_valid_records(shop, "attributes")
    expected = [
        (*judgement[1:], description, brand)
        for judgement in get_expected_valid_records(shop, "train")
        for description in [
            text for _, product_uid, text in descriptions if product_uid == judgement[2]
        ]
        or [None]
        for brand in [
            value
            for _, *key, value in attributes
            if key == [judgement[2], BRAND_ATTRIBUTE]
        ]
        or [None]
    ]
    assert_rows(loading.merged_from_files(spark, shop).toArrow(), expected)


def test_rejected_records_are_quarantined_and_rerun_skips_parsing(spark, odd):
    loading.load_judgement_files(spark, odd)
    workspace = Workspace.open(spark, odd)
    loading.load_table(workspace, JUDGEMENTS)
    assert set(workspace.store.actions.values()) == {"reused"}

    rejected_df = workspace.stage("rejected_judgements", [DELIVERIES], pytest.fail)
    expected = [
        result
        for result in parse_expected_records(odd, "train")
        if isinstance(result[1], str)
    ]
    assert_rows(rejected_df.select("file_id", "reason").toArrow(), expected)
    assert rejected_df.where("record_no = 4").first().record == "3,7,short,1"


@pytest.fixture
def csv_folder(tmp_path):
    (tmp_path / "train.csv").write_bytes(
        b'id,product_uid,product_title,search_term,relevance\n1,7,"Caf\xe9, 3"" tiles",a\\b,2.5\n'
    )
    (tmp_path / "product_descriptions.csv").write_text(
        'product_uid,product_description\n7," crème\ntile "\n', "utf-8"
    )
    (tmp_path / "attributes.csv").write_text(
        f"product_uid,name,value\n,,\n7,{BRAND_ATTRIBUTE},Ironvale\n"
    )
    return tmp_path


def test_reads_plain_csv_files_as_sources(spark, csv_folder, configure):
    configure(f"{CSV_ENCODING_KEY}.{DESCRIPTIONS}", "UTF-8")
    configure(f"{CSV_MULTI_LINE_KEY}.{JUDGEMENTS}", "false")
    workspace = Workspace.open(spark, csv_folder)
    assert_rows(
        workspace.source(JUDGEMENTS).toArrow(), [(1, 7, 'Café, 3" tiles', "a\\b", 2.5)]
    )
    assert_rows(workspace.source(DESCRIPTIONS).toArrow(), [(7, " crème\ntile ")])
    assert_rows(
        workspace.source(ATTRIBUTES).toArrow(),
        [(None, None, None), (7, BRAND_ATTRIBUTE, "Ironvale")],
    )
    assert workspace.source(STOP_WORDS).where("word = 'the'").count() == 1
    assert list(workspace.store.actions) == [
        f"typed_{table}" for table in (JUDGEMENTS, DESCRIPTIONS, ATTRIBUTES)
    ]
    with pytest.raises(FileNotFoundError):
        workspace.source(DESCRIPTION_UPDATES)


def test_cli_prints_or_writes_result(spark, csv_folder, capsys):
    main(["processed_judgements", str(csv_folder)])
    assert (
        "| 1 | 1 | 7 | caf   3  tile | a b | 2.5000 | cr  me tile | ironval |"
        in capsys.readouterr().out
    )

    output_path = str(csv_folder / "cleaned")
    main(["clean_markup", str(csv_folder), "--output", output_path, "--format", "csv"])
    output_df = read_csv(
        spark, output_path, "product_uid long, cleaned string", "UTF-8"
    )
    assert_rows(output_df.toArrow(), [(7, " crÃ¨me\ntile ")])


def test_materialized_stages_are_reused_across_processes(odd, tmp_path):
    command = [
        sys.executable,
        "-m",
        "shelfrank",
        "merged_judgements",
        odd,
        "--master",
        "local[2]",
    ]
    env = {**os.environ, "PYTHONPATH": os.pathsep.join(sys.path)}
    first_run, second_run = (
        subprocess.run(
            command,
            cwd=tmp_path,
            env=env,
            capture_output=True,
            text=True,
            check=True,
            timeout=300,
        )
        for _ in range(2)
    )
    assert "built merged" in first_run.stderr
    assert "reused merged" in second_run.stderr and "built " not in second_run.stderr


def test_markdown_table_escapes_and_formats_cells(spark):
    df = create_small_dataframe(
        spark,
        [("a|b\nc", 1 / 3, [0.5]), (None, None, [])],
        "text string, x double, v array<double>",
    )
    assert to_markdown_table(df).splitlines() == [
        "| text | x | v |",
        "| --- | --- | --- |",
        "| a\\|b<br>c | 0.3333 | [0.5000] |",
        "|  |  | [] |",
    ]
