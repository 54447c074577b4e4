"""Tests for drafting ledger entries from unposted absences, using synthetic staff records."""

from datetime import date
from pathlib import Path

from musterbook import cli
from musterbook.conventions import CONTRACT_DAY_KEY, FULL_DAY_POSTING
from musterbook.inputs import Inputs
from musterbook.jobs.drafts import IS_DRAFTED, run_drafts
from musterbook.period import SCHOOL_YEAR
from tests import made_up
from tests.compare import assert_same_rows

LONG_ID = 2**53 + 1


def absence(
    employee,
    day,
    worked="0:00",
    missing="8:00",
    contract="1",
    text=made_up.UNEXCUSED_ABSENCE,
):
    return (
        "OFFICE",
        "ANA",
        str(employee),
        contract,
        text,
        f"{day}/6/2024",
        worked,
        missing,
    )


def test_writes_draft_and_held_back_outputs_for_each_status(spark, tmp_path, output):
    attendance = [
        *(absence(999999, 3), absence("junk", 3), absence(1, 3, contract="?")),
        *(absence(2, day) for day in (3, 4, 5, 6)),
        *(absence(LONG_ID, 3, "4:00", "4:00"), absence(LONG_ID, 3, "00:00:30", None)),
        *(absence(3, 3, "6:00", "2:00"), absence(3, 3, "4h", "2:05:59")),
        absence(3, 3, text="PRESENTE"),
        *(absence(4, 3, None), absence(4, 4, "8:00", "0:00")),
    ]
    tables = {
        "attendance": attendance * 2,
        "ledger": [(1, FULL_DAY_POSTING, "2", "1", "03/06/2024", "3.9")],
        "leaves": [
            (n, e, "1", None, "03/06/2024", "04/06/2024")
            for n, e in enumerate(["2", "0"])
        ],
    }
    data_dir = made_up.write_tables(tmp_path, tables)
    command = ["draft-postings", "--data", data_dir, "--output", output]
    for _ in range(2):
        assert cli.main([*command, "--start", "01/06/2024", "--end", "30/06/2024"]) == 0

    files = [
        p.read_text("utf-8").splitlines()
        for p in Path(output).glob("draft_postings/*.csv")
    ]
    assert {lines[0] for lines in files} == {
        "frequencia;numfunc;numvinc;dtini;quantidade"
    }
    assert sorted(line for lines in files for line in lines[1:]) == [
        "34 - FALTA INJUSTIFICADA PROPORCIONAL;3;1;03/06/2024;125",
        "8 - FALTA INJUSTIFICADA;2;1;06/06/2024;1",
        f"8 - FALTA INJUSTIFICADA;{LONG_ID};1;03/06/2024;1",
    ]
    held_back = [
        (999999, 1, 3, "unidentified"),
        (0, 1, 3, "unidentified"),
        (1, 0, 3, "unidentified"),
    ]
    held_back += [(2, 1, 4, "on_leave"), (2, 1, 5, "in_span")]
    held_back += [(4, 1, 3, "no_time"), (4, 1, 4, "no_time")]
    assert_same_rows(
        spark.read.parquet(f"{output}/held_back").select(*CONTRACT_DAY_KEY, "status"),
        [(*ids, date(2024, 6, day), status) for *ids, day, status in held_back],
    )


def test_only_held_back_days_remain_unposted_after_import(spark, small_dir, output):
    inputs = Inputs(spark, small_dir)
    unposted_df = run_drafts(inputs, SCHOOL_YEAR, output)
    assert unposted_df.filter(IS_DRAFTED).count() > 0
    updated_inputs = inputs.replacing(
        ledger=[*inputs.locations("ledger"), f"{output}/draft_postings"]
    )
    remaining_df = run_drafts(updated_inputs, SCHOOL_YEAR, f"{output}/later")
    assert_same_rows(remaining_df, unposted_df.filter(f"NOT {IS_DRAFTED}"))
