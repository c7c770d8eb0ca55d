import logging
import math
import re

import pytest

from riskloom.operators.ingest import validate_lines, parse_all_lines
from riskloom.plans import ingestion
from riskloom.sources.editions import get_latest_snapshot
from riskloom.sources.raw_files import read_text_lines
from tests.support import APPLICANT, collect_by_key, make_data_folder


def line(label="1", **overrides):
    return " ".join([*map(str, (APPLICANT | overrides).values()), label])


def make_input_folder(tmp_path, lines):
    rows = [
        {"line_id": i, "file_name": "a.txt", "line": text}
        for i, text in enumerate(lines)
    ]
    return make_data_folder(tmp_path / "in", application_lines=rows)


# Synthetic edge cases and malformed lines.
SPECIAL_CHARACTER_CODES = ["a,b", '"', '""', 'x"y', "\\", '\\"', "\tx\t", "#"]
SPECIAL_CHARACTER_CODES += ["é\U0001f600", "a\rb", "a\nb", "\0"]
ACCEPTED_CASES = [
    (line() + "\r", {}),
    (line("2"), {"target": 1}),
    (line("3"), {"target": None}),
    (line(""), {"target": None}),
    (line() + "\r\r", {"target": None}),
    (line(age="NA", job="", purpose="NA"), {"age": None, "job": None, "purpose": None}),
    (
        line(age="-2147483648", duration="0000000000007"),
        {"age": -(2**31), "duration": 7},
    ),
    (line(credit_amount="9" * 400), {"credit_amount": math.inf}),
    (line(credit_amount="-0.10"), {"credit_amount": -0.1}),
    (line(job="null", purpose="na"), {"job": "null", "purpose": "na"}),
    (" " * 20, dict.fromkeys([*APPLICANT, "target"])),
    *(
        (line(checking_account=code), {"checking_account": code})
        for code in SPECIAL_CHARACTER_CODES
    ),
]
REJECTED_CASES = [
    (None, ("blank", 0, None)),
    ("\r", ("blank", 0, None)),
    (" ", ("token_count", 2, None)),
    (line() + " ", ("token_count", 22, None)),
    (line().replace(" ", "\t"), ("token_count", 1, None)),
    (line(age="2147483648"), ("bad_number", 21, "age")),
    (line(age="x", duration="1.0"), ("bad_number", 21, "duration")),
    *(
        (line(age=token), ("bad_number", 21, "age"))
        for token in ("+4", "-", "٤١", "41\n", "na")
    ),
    *(
        (line(credit_amount=token), ("bad_number", 21, "credit_amount"))
        for token in ("1e3", "5.", ".5", "NaN", "1,5")
    ),
]


def test_lines_round_trip_or_are_rejected_with_reason(spark, tmp_path):
    folder = make_input_folder(
        tmp_path, [text for text, _ in ACCEPTED_CASES + REJECTED_CASES]
    )
    assert collect_by_key(ingestion.ingest_raw_lines(spark, folder), "line_id") == {
        i: {"line_id": i, **APPLICANT, "target": 0} | overrides
        for i, (_, overrides) in enumerate(ACCEPTED_CASES)
    }
    assert sorted(map(tuple, ingestion.ingest_rejects(spark, folder).collect())) == [
        (i, "a.txt", *rejection)
        for i, (_, rejection) in enumerate(REJECTED_CASES, len(ACCEPTED_CASES))
    ]


@pytest.mark.parametrize("subfolder", ["", "raw"])
def test_ingests_folder_of_text_files(spark, tmp_path, caplog, subfolder):
    (tmp_path / subfolder).mkdir(exist_ok=True)
    (tmp_path / subfolder / "one.txt").write_text(
        f"{line()}\r\n{line('2')}\ncut short\n"
    )
    (tmp_path / subfolder / "two.txt").write_text(line("2"))
    with caplog.at_level(logging.INFO, "riskloom"):
        ingested_df = ingestion.ingest_raw_lines(spark, str(tmp_path))
    assert sorted(
        row["target"] for row in collect_by_key(ingested_df, "line_id").values()
    ) == [0, 1, 1]
    assert "Saved 3 applications" in caplog.text
    assert ingestion.ingest_rejects(spark, str(tmp_path)).first().file_name == "one.txt"


def test_rerun_rewrites_partial_output_and_keeps_committed_output(
    spark, tmp_path, monkeypatch
):
    folder = make_input_folder(tmp_path, [line(), "cut"])
    output = tmp_path / "out"
    original_write = ingestion.write_ingested

    def write_and_fail(df, path):
        original_write(df.limit(0), path)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ingestion, "write_ingested", write_and_fail)
        ingestion.ingest_raw_lines(spark, folder, output_dir=str(output))
    assert get_latest_snapshot(spark, str(output)) is None

    assert (
        ingestion.ingest_raw_lines(spark, folder, output_dir=str(output)).count() == 1
    )
    assert get_latest_snapshot(spark, str(output)).read("rejects").count() == 1
    mtimes = {path: path.stat().st_mtime_ns for path in output.rglob("*")}
    assert (
        ingestion.ingest_raw_lines(spark, folder, output_dir=str(output)).count() == 1
    )
    assert mtimes == {path: path.stat().st_mtime_ns for path in output.rglob("*")}


def test_parsing_codegen_stays_below_jit_method_size_limit(spark, tmp_path, capsys):
    (tmp_path / "one.txt").write_text(line())
    parse_all_lines(validate_lines(read_text_lines(spark, str(tmp_path)))).explain(
        "codegen"
    )
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < 8000
