import inspect

import pytest

from shoptide import catalog
from shoptide.cli import main
from shoptide.sources import kafka
from shoptide.streaming.warehouse import get_stage_jobs
from tests.support.compare import assert_matches_reference
from tests.support.queries import get_library_functions
from tests.support.topics import MIDNIGHT, insert, format_shop_time, view


@pytest.fixture
def places(warehouse):
    names = ("input", "output", "checkpoint")
    return [f"--{name}={getattr(warehouse, name)}" for name in names]


def test_every_job_and_layer_is_in_the_catalog(warehouse):
    functions = get_library_functions()
    jobs = {
        name.removeprefix("start_") for name in functions if name.startswith("start_")
    }
    # page_log is a subset of log_split, and partition_intake has its own CLI command.
    assert jobs - {"page_log", "partition_intake"} == set(catalog.JOBS)
    accessors = [
        function
        for name, function in functions.items()
        if name.endswith(("_table", "_log")) and not name.startswith("start_")
        if list(inspect.signature(function).parameters) == ["warehouse"]
    ]
    assert {accessor(warehouse).name for accessor in accessors} <= set(
        catalog.layers(warehouse)
    )


@pytest.mark.parametrize("chain", catalog.CHAINS)
def test_resolve_stages_preserves_chain_stages(chain):
    stages = [set(get_stage_jobs(stage)) for stage in catalog.CHAINS[chain]]
    assert [set(stage) for stage in catalog.resolve_stages([chain])] == stages


def test_list_includes_all_jobs_rebuilds_and_reports(capsys):
    main(["list"])
    listed_names = {line.split()[0] for line in capsys.readouterr().out.splitlines()}
    assert {*catalog.JOBS, *catalog.REBUILDS, *catalog.REPORTS} <= listed_names


def test_run_orders_jobs_by_dependency_and_resumes_from_checkpoint(
    warehouse, inbox, places, capsys
):
    for user in (1, 2):
        inbox.send(
            "topic_db",
            insert("user_info", 0, id=user, create_time=format_shop_time(user)),
        )
        main(["run", "registration_window", "registrations", *places])
    main(["show", "dws_user_user_register_window", "--output", warehouse.output])
    assert (
        f"|{format_shop_time(0)}|{format_shop_time(10)}|          2|"
        in capsys.readouterr().out
    )


def test_set_passes_parameter_to_jobs_that_accept_it(warehouse, inbox, places):
    for seconds in (60, 0):
        inbox.send("topic_db", insert("order_info", seconds))
        main(
            [
                "run",
                "province_window",
                "favourites",
                *places,
                "--live",
                "--set",
                "lateness=51",
            ]
        )
    assert (
        catalog.layers(warehouse)["dws_trade_province_order_window"].read().count() == 2
    )


def test_each_batch_is_logged_once_with_late_row_count(inbox, places, caplog):
    for seconds in (60, 0):
        inbox.send("topic_db", insert("order_info", seconds))
        main(["run", "province_window", *places, "--live"])
    lines = [line for line in caplog.messages if line.startswith("province_window@")]
    assert [line.split()[2] for line in lines] == ["0:", "1:", "2:"]
    assert lines[-1].endswith("at least 1 dropped as late")


def test_totals_shows_daily_counts_for_populated_layers(
    warehouse, inbox, places, capsys
):
    inbox.send("topic_log", view("m", 0))
    main(["run", "log_split", *places])
    main(["totals", "traffic", "--output", warehouse.output])
    stdout = capsys.readouterr().out
    assert (
        "|log_page_detail|2025-03-03|        1|" in stdout
        and "traffic_window" not in stdout
    )


def test_unknown_parameter_or_layer_error_lists_valid_names(warehouse, places):
    with pytest.raises(
        SystemExit, match="is called speed; there are: lateness, patience_ms"
    ):
        main(["run", "bounces", *places, "--set", "speed=1"])
    with pytest.raises(
        SystemExit, match="no layer is called orders; there are: .*quarantine"
    ):
        main(["show", "orders", "--output", warehouse.output])


def test_report_is_saved_as_parquet(spark, tiny_dir, tmp_path):
    main(
        [
            "report",
            "status_transitions",
            "--input",
            tiny_dir,
            "--save",
            f"{tmp_path}/report",
        ]
    )
    assert_matches_reference(
        spark.read.parquet(f"{tmp_path}/report"), "status_transitions", tiny_dir
    )


def test_rebuild_is_idempotent(warehouse, tiny_dir):
    for _ in range(2):
        main(
            ["rebuild", "wide_skus", "--input", tiny_dir, "--output", warehouse.output]
        )
    assert_matches_reference(
        catalog.layers(warehouse)["dim_sku_wide"].read(), "sku_snowflake", tiny_dir
    )


def test_partitioned_log_is_ingested_split_and_its_fields_listed(
    spark, tmp_path, capsys
):
    message = (0, 0, None, MIDNIGHT, view("device", 0, new_field="x"))
    topic_df = spark.createDataFrame([message], kafka.PARTITIONED_MESSAGE_SCHEMA)
    topic_df.write.parquet(f"{tmp_path}/broker/topic_log.parquet")
    broker, landing, output = (
        f"{tmp_path}/{name}" for name in ("broker", "landed", "output")
    )
    checkpoint_arg = f"--checkpoint={tmp_path}/state"
    intake_args = ["intake", "topic_log", "--partitions=2", "--flush"]
    main([*intake_args, "--input", broker, "--output", landing, checkpoint_arg])
    main(["run", "log_split", "--input", landing, "--output", output, checkpoint_arg])
    main(["fields", "--output", output])
    assert "common.new_field" in capsys.readouterr().out
