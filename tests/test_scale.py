"""Check the query plan properties needed to scale to large, skewed inputs."""

import re
import subprocess
import sys
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle

from musterbook.catalog import named_queries
from musterbook.conventions import FULL_DAY_POSTING
from musterbook.crosscheck import to_equivalent_sql
from musterbook.inputs import Inputs
from musterbook.jobs.audit import absence_audit
from musterbook.jobs.requests import run_requests
from musterbook.jobs.typed_store import read_attendance, store_attendance
from musterbook.operators.keywords import KeywordRules
from musterbook.period import SCHOOL_YEAR, Period
from musterbook.plans import leaves
from musterbook.plans.report import annotate_leaves, audit
from musterbook.sources import xlsx
from musterbook.sources.deliveries import read_deliveries
from musterbook.sources.layouts import LEAVES
from tests import made_up
from tests.compare import assert_matches_sql, assert_same_rows

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

LAZY_QUERIES = {
    name: query
    for name, query in named_queries().items()
    if ".plans." in query.__module__
}


@pytest.fixture
def explained(capsys):
    def get_plan(df, mode="simple"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return get_plan


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_plan_has_no_cross_join_or_python_udf(
    spark, configured, explained, tiny_dir, name
):
    with configured(NO_BROADCAST):
        plan = explained(LAZY_QUERIES[name](spark, tiny_dir))
    assert not re.search("CartesianProduct|NestedLoop|EvalPython", plan)


def test_audit_scans_each_table_once_with_predicate_pushdown(
    spark, explained, tiny_dir
):
    plan = explained(audit(Inputs(spark, tiny_dir), SCHOOL_YEAR), "formatted")
    schemas = re.findall("ReadSchema: (.*)", plan)
    assert len(schemas) == 4
    assert not re.search(
        "horaexecutada|export_name|loaded_at|quantidade", "".join(schemas)
    )
    assert "StringContains(mf,INJUSTIFICADA)" in plan and "In(frequencia" in plan
    assert not re.search("SinglePartition|Python|Arrow|NestedLoop", plan)


def scanned_tables(plans):
    """Return the table name for each scan in ``plans``."""
    # An adaptive plan may list the same scan twice, so deduplicate by its output attributes.
    scan_pattern = re.compile(
        r"(Output .*)\nBatched: .*\nLocation: .*/(\w+)\.parquet\]"
    )
    return [name for plan in plans for _, name in set(scan_pattern.findall(plan))]


@pytest.mark.parametrize(
    "name",
    [
        "absence_streaks",
        "rolling_absence_peaks",
        "contract_month_statement",
        "postings_during_leave",
        "unusual_workplace_months",
        "audit_requested_periods",
        "absence_leave_matches",
        "check_input_files",
    ],
)
def test_large_tables_are_scanned_at_most_once(spark, executed, tiny_dir, name):
    scans = scanned_tables(
        executed(lambda: named_queries()[name](spark, tiny_dir).collect())
    )
    large_tables = [
        table for table in scans if table not in ("audit_requests", "region_rules")
    ]
    assert large_tables and len(large_tables) == len(set(large_tables))


def test_seven_year_audit_scans_each_table_once(spark, explained, tiny_dir):
    period = Period(date(2019, 1, 1), date(2025, 12, 31))
    plan = explained(audit(Inputs(spark, tiny_dir), period), "formatted")
    assert sorted(scanned_tables([plan])) == [
        "attendance",
        "leaves",
        "ledger",
        "placement",
    ]


def test_typed_store_deduplicates_with_sort_aggregate_before_shuffle(
    spark, executed, tiny_dir, output
):
    attendance = Inputs(spark, tiny_dir).attendance
    original_conf = spark.conf.getAll
    plans = "".join(executed(lambda: store_attendance(attendance, output)))
    assert "ObjectHashAggregate" not in plans
    assert re.search(r"Exchange \(\d+\)\n.*SortAggregate", plans)
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize(
    "session_split, most_bytes", [("128m", 16 << 10), ("8k", 8 << 10)]
)
def test_typed_store_caps_input_split_size(
    spark,
    configured,
    monkeypatch,
    small_dir,
    tmp_path,
    output,
    session_split,
    most_bytes,
):
    export_path = str(tmp_path / "export.parquet")
    pq.write_table(
        pq.read_table(f"{small_dir}/attendance.parquet")[:3000], export_path, 100
    )
    size_check = f"assert_true(_metadata.file_block_length <= {most_bytes}) IS NULL"
    attendance = Inputs(
        spark, attendance=spark.read.parquet(export_path).filter(size_check)
    ).attendance
    monkeypatch.setattr("musterbook.jobs.typed_store.MAX_SPLIT_BYTES", 16 << 10)
    with configured({"spark.sql.files.maxPartitionBytes": session_split}):
        store_attendance(attendance, output)
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == session_split
    assert read_attendance(spark, output).selectExpr("sum(copies)").first() == (3000,)


def shuffled_columns(plans):
    """Return the set of input column names for each shuffle in ``plans``."""
    inputs = re.findall(r"\) Exchange\nInput (.*)", "".join(plans))
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]


def test_findings_fan_out_to_requests_after_last_shuffle(
    spark, executed, tiny_dir, output
):
    rows = [(1, "01/03/2024", "31/03/2024"), (2, "15/03/2024", "15/04/2024")]
    requests_df = spark.createDataFrame(
        rows, ["request_id", "data_inicial", "data_final"]
    )
    inputs = Inputs(spark, tiny_dir, audit_requests=requests_df)
    original_conf = spark.conf.getAll
    shuffles = shuffled_columns(executed(lambda: run_requests(inputs, output)))
    finding_shuffles = [columns for columns in shuffles if "employee_name" in columns]
    assert finding_shuffles and not any(
        "request_id" in columns for columns in finding_shuffles
    )
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("form", ["files", "table.parquet"])
def test_file_content_is_not_shuffled_given_enough_splits(
    spark, configured, explained, tmp_path, form
):
    num_files = spark.sparkContext.defaultParallelism
    folder = tmp_path / form
    folder.mkdir()
    for delivery in made_up.deliveries(
        *[made_up.csv_file([LEAVES.headers, "12345"])] * num_files
    ):
        if form == "files":
            (folder / f"{delivery[0]}.csv").write_bytes(delivery[-1])
        else:
            pq.write_table(
                made_up.table("leave_files", [delivery]), folder / str(delivery[0])
            )
    with configured(NO_BROADCAST):
        files = read_deliveries(spark, [str(folder)])
        shuffles = re.findall(r"\) Exchange\nInput .*", explained(files, "formatted"))
    assert "content" not in "".join(shuffles)
    assert sorted(row.file_id for row in files.collect()) == list(
        range(1, num_files + 1)
    )


def test_hot_key_triggers_skew_handling_in_every_audit_join(
    spark, configured, explained, tiny_dir
):
    is_hot_key = "id % 3 = 0"
    attendance = spark.range(0, 90_000, numPartitions=12).selectExpr(
        "'SEDE' AS setor",
        "sha2(string(id), 256) AS nome",
        f"string(IF({is_hot_key}, 999999, id)) AS matricula",
        "'7' AS vinculo",
        f"'{FULL_DAY_POSTING}' AS mf",
        "'10/06/2024' AS datafrequencia",
        "'' AS horaexecutada",
        "'' AS saldofaltante",
    )
    skew_conf = {
        **NO_BROADCAST,
        "spark.sql.shuffle.partitions": "24",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
    }
    with configured(skew_conf):
        report = audit(Inputs(spark, tiny_dir, attendance=attendance), SCHOOL_YEAR)
        assert len(report.collect()) == 90_000
    final_plan = explained(report).partition("== Initial Plan ==")[0]
    joins = re.findall(r"\w+Join\S*", final_plan)
    assert joins and set(joins) == {"SortMergeJoin(skew=true)"}


def test_audit_matches_sql_without_broadcast_or_inlined_rules(
    spark, configured, messy_dir
):
    inputs = Inputs(spark, messy_dir)
    inputs.rules = KeywordRules(inputs.rules.table, max_inline=2)
    with configured(NO_BROADCAST):
        assert_matches_sql(
            audit(inputs, SCHOOL_YEAR), to_equivalent_sql(absence_audit), messy_dir
        )


def test_pickled_task_runs_without_package_installed(tmp_path):
    task = cloudpickle.dumps((xlsx.read_sheets, made_up.workbook({"Dados": []})))
    worker_script = (
        "import pickle, sys; sys.modules['musterbook'] = None;"
        "read, content = pickle.load(sys.stdin.buffer); print(next(read(content))[0])"
    )
    stdout = subprocess.check_output(
        [sys.executable, "-c", worker_script], input=task, cwd=tmp_path
    )
    assert stdout.strip() == b"Dados"


@pytest.fixture
def crowded_leaves(spark):
    """Build 300,000 mostly open-ended leaves for one contract; a pairwise join would take hours."""
    return spark.range(300_000).selectExpr(
        "id AS line_no",
        "999999L AS employee_id",
        "1L AS contract_id",
        "string(id % 300) AS leave_type",
        "DATE'2024-10-26' - int(id % 300) AS start_date",
        "IF(id < 300, DATE'2024-10-26', DATE'9999-12-31') AS end_date",
    )


def test_annotate_leaves_avoids_pairwise_join_on_hot_key(spark, crowded_leaves):
    days = spark.range(300_000).selectExpr(
        "999999L AS employee_id",
        "1L AS contract_id",
        "DATE'2024-01-01' + int(id % 300) AS absence_date",
    )
    counts = (
        annotate_leaves(days, crowded_leaves)
        .groupBy("absence_date", "leave_type")
        .count()
    )
    assert_same_rows(
        counts, [(date(2024, 10, 26) - timedelta(n), str(n), 1_000) for n in range(300)]
    )


def test_count_overlaps_avoids_pairwise_join_on_hot_key(crowded_leaves):
    overlaps = leaves.count_overlaps(crowded_leaves)
    counts = overlaps.groupBy("overlap_count", "other_type_count").count()
    assert counts.collect() == [(299_999, 299_000, 300_000)]
