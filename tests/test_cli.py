"""End-to-end CLI tests covering CSV ingestion, delivery to every sink and maintenance."""

import shlex

import pytest

from sortyard.cli import COMMANDS, main
from sortyard.cli.options import ACCESS_KEY_VARIABLE
from sortyard.plans.catalogue import QUERIES
from sortyard.sinks.rest_tables import RequestJournal
from tests.support.rows import CITY_LINES, keyed, collect_tuples
from tests.support.sessions import selected_names, run_concurrently

# The endpoint URL is a test placeholder; a dry run never calls it.
_TABLE_ARGS = "--endpoint https://database.invalid --dry-run --journal {out}/result"
_STREAM_ARGS = "--topic {data}/topic_messages.parquet --checkpoint {out}/progress"
_CITY_ARGS = "--cities {root}/cities.txt"
_OUTPUT_ARGS = "--output {out}/result"

# Command sequences that must each write rows to the Parquet directory "result".
SCRIPTS = {
    "domestic": [
        "train-domestic --data {data} --model {out}/model",
        "score-domestic --model {out}/model --table {data}/customer_records.parquet "
        + _OUTPUT_ARGS,
    ],
    "follow": [
        "seed-customers --data {data} --output {out}/table",
        f"follow current-customers {_STREAM_ARGS} {_CITY_ARGS} --once --output {{out}}/table",
        "maintain-customers --table {out}/table",
        "snapshot current-customers --table {out}/table " + _OUTPUT_ARGS,
    ],
    "alerts": [
        f"route-folders {_STREAM_ARGS} {_CITY_ARGS} --once --alerts-folder {{out}}/alerts",
        "compact-alerts --alerts-folder {out}/alerts --output {out}/compact --quarantine {out}/a",
        "redrive-alerts --alerts-folder {out}/alerts --data {data} --topic {out}/result "
        "--quarantine {out}/b " + _CITY_ARGS,
    ],
    "release": [
        f"follow quarantine {_STREAM_ARGS} {_CITY_ARGS} --once --output {{out}}/dropped",
        f"release-dropped --quarantine {{out}}/dropped {_CITY_ARGS} --always-listed Lyon {_OUTPUT_ARGS}",
    ],
    "backfill": [
        f"route-folders {_STREAM_ARGS} {_CITY_ARGS} --once --usa-folder {{out}}/usa",
        "backfill --usa-folder {out}/usa --data {data} --quarantine {out}/a --name one "
        + _TABLE_ARGS,
    ],
    "erase-deleted": ["erase-deleted --data {data} " + _OUTPUT_ARGS],
    "ingest": [
        "ingest --source {root}/exports --public --topic {out}/result --set-aside {out}/a"
    ],
    "watch": [
        "watch --source {root}/exports --topic {out}/result --checkpoint {out}/c --once"
    ],
    "ingest-table": ["ingest-table --data {data} --topic {out}/result"],
    "ingest-changes": ["ingest-changes --data {data} --topic {out}/result"],
    "route-tables": [
        f"route-tables {_STREAM_ARGS} {_CITY_ARGS} {_TABLE_ARGS} --once --on-error continue"
    ],
    "replay": [f"replay {_STREAM_ARGS} {_CITY_ARGS} --usa-topic {{out}}/result"],
    "catch-up": [
        f"catch-up {_STREAM_ARGS} {_CITY_ARGS} --once --data {{data}} --offset-log {{out}}/log "
        "--usa-topic {out}/result"
    ],
    "follow-producers": [f"follow-producers {_STREAM_ARGS} {_OUTPUT_ARGS} --once"],
    "switch-lists": [
        f"switch-lists {_STREAM_ARGS} {_CITY_ARGS} {_OUTPUT_ARGS} --once --at 2025-03-17 "
        "--revised {root}/cities.txt"
    ],
    "archive-topic": [f"archive-topic {_STREAM_ARGS} {_OUTPUT_ARGS} --once"],
    "redeliver": [
        f"redeliver --data {{data}} {_CITY_ARGS} {_TABLE_ARGS} --name monday"
    ],
    "account-exports": ["account-exports --data {data} --quarantine {out}/result"],
    "clean-types": [
        "clean-types --data {data} --output {out}/clean --quarantine {out}/result"
    ],
    "dedupe": ["dedupe --data {data} " + _OUTPUT_ARGS],
    "revalidate": [f"revalidate --data {{data}} {_CITY_ARGS} {_OUTPUT_ARGS}"],
    "query": ["query late_messages --data {data} " + _OUTPUT_ARGS],
}


@pytest.fixture(scope="module")
def root(tmp_path_factory):
    folder = tmp_path_factory.mktemp("commands")
    (folder / "cities.txt").write_text("\n".join(CITY_LINES))
    (folder / "exports").mkdir()
    (folder / "exports" / "a.csv").write_text(
        'location,id\n"Boston, MA",1\nLyon,2\n,3\nParis\n'
    )
    return folder


@pytest.fixture(scope="module")
def run(spark, root, awkward_dir):
    def run_command(command, output_dir):
        main(
            [
                arg.format(root=root, data=awkward_dir, out=output_dir)
                for arg in shlex.split(command)
            ]
        )

    return run_command


@pytest.fixture(scope="module")
def n_rows_left(spark, request, root, run):
    def run_script(name):
        for command in SCRIPTS[name]:
            run(command, root / name)
        return spark.read.parquet(
            str(root / name / "result"), recursiveFileLookup=True
        ).count()

    return run_concurrently(run_script, selected_names(request))


@pytest.mark.parametrize("name", SCRIPTS)
def test_commands_write_to_configured_output(name, n_rows_left):
    assert n_rows_left[name].result() > 0


def test_run_all_delivers_csv_files_to_all_sinks(spark, run, tmp_path, caplog):
    run(
        "run-all --source {out}/absent --fallback {root}/exports --topic {out}/raw "
        "--checkpoint {out}/progress --usa-folder {out}/usa --alerts-folder {out}/alerts "
        f"--usa-topic {{out}}/usa-topic --alerts-topic {{out}}/alerts-topic {_CITY_ARGS} {_TABLE_ARGS}",
        tmp_path,
    )
    assert collect_tuples(spark.read.json(str(tmp_path / "usa")), "id", "country") == [
        ("1", "Boston, MA")
    ]
    assert collect_tuples(
        spark.read.json(str(tmp_path / "alerts")), "id", "country"
    ) == [("3", "")]
    delivered_df = RequestJournal(str(tmp_path / "result")).delivered_records(spark)
    assert keyed(delivered_df, "id", "target_table") == {
        "1": "customers_usa",
        "2": "customers_alerts",
        "3": "customers_alerts",
        None: "customers_usa",
    }
    assert "published 4 messages and delivered" in caplog.text


def test_live_requests_require_access_key_env_var(run, tmp_path, monkeypatch):
    monkeypatch.delenv(ACCESS_KEY_VARIABLE, raising=False)
    command = "retry-refused --earlier {out}/a --journal {out}/b --endpoint https://database.invalid"
    with pytest.raises(SystemExit, match=ACCESS_KEY_VARIABLE):
        run(command, tmp_path)


def test_queries_command_lists_every_query_with_description(capsys):
    main(["queries"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(QUERIES)
    assert all(line.endswith(".") for line in lines)


@pytest.mark.parametrize("command", COMMANDS, ids=lambda command: command.name)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command.name, "--help"])
    assert command.run.__doc__.split()[0] in capsys.readouterr().out
