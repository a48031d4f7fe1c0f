from contextlib import ExitStack
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from clicksieve.storage import files, scratch
from clicksieve.storage.publish import publish_split, publishing, publishing_at
from clicksieve.storage.versions import VersionedTables
from tests.builders import make_df
from tests.compare import tuples


def publish_text_file(spark, root: Path, text: str, fail: bool = False) -> None:
    with publishing(spark, str(root), "job") as staging_dir:
        files.write_text_file(spark, f"{staging_dir}/note", text)
        if fail:
            raise InterruptedError


def test_failed_publish_leaves_only_previous_output(spark, tmp_path):
    publish_text_file(spark, tmp_path, "first")
    with pytest.raises(InterruptedError):
        publish_text_file(spark, tmp_path, "second", fail=True)
    assert [path.read_text() for path in tmp_path.rglob("note")] == ["first"]


def test_publish_archives_replaced_outputs_and_stale_attempts(spark, tmp_path):
    stale_attempt_dir = tmp_path / "_attempts" / "job" / "killed"
    stale_attempt_dir.mkdir(parents=True)
    (stale_attempt_dir / "note").write_text("half")
    publish_text_file(spark, tmp_path, "first")
    publish_text_file(spark, tmp_path, "second")
    paths = tmp_path.rglob("note")
    contents = {path.relative_to(tmp_path).parts[0]: path.read_text() for path in paths}
    assert contents == {"note": "second", "_replaced": "first", "_discarded": "half"}


def test_publish_split_creates_both_tables_when_one_is_empty(spark, tmp_path):
    df = make_df(spark, "n int, folder string", [(1, "a"), (2, "b")])
    table_names = ("kept", "others")
    matched_df, unmatched_df = publish_split(
        df, col("n") > 0, str(tmp_path), table_names, ["folder"]
    )
    assert (tuples(matched_df), tuples(unmatched_df)) == ([(1, "a"), (2, "b")], [])


def test_commits_are_idempotent_and_atomic(spark, tmp_path):
    tables = VersionedTables(spark, str(tmp_path))

    def write(commit_dir):
        spark.range(2).write.parquet(f"{commit_dir}/numbers")

    def write_then_fail(commit_dir):
        write(commit_dir)
        raise InterruptedError

    assert tables.newest("numbers", "id bigint").isEmpty()
    assert [tables.apply(change_id, write) for change_id in ("b", "a", "b")] == [
        True,
        True,
        False,
    ]
    with pytest.raises(InterruptedError):
        tables.apply("c", write_then_fail)
    assert tables.changes() == ["b", "a"]
    assert tables.appended("numbers", "id bigint").count() == 4
    with pytest.raises(ValueError, match="change id"):
        tables.apply("../elsewhere", write)
    with pytest.raises(RuntimeError, match="another writer"):
        tables.apply("slow", lambda _: tables.apply("quick", write))


def test_scratch_tables_use_shared_root_and_are_deleted_on_scope_exit(spark):
    with scratch.scratch_scope(spark):
        checkpointer = scratch.IterationCheckpointer(spark)
        first_df = checkpointer.advance(spark.range(3))
        second_df = checkpointer.advance(first_df.filter("id > 0"))
        old_file = first_df.inputFiles()[0]
        new_file = second_df.inputFiles()[0]
        scratch_root = files.qualify_path(spark, scratch.get_scratch_root(spark))
        assert files.qualify_path(spark, new_file).startswith(scratch_root)
        assert second_df.count() == 2 and not files.exists(spark, old_file)
    assert not files.exists(spark, new_file)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_root_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(
        master=master, applicationId="app1", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert (
        scratch.get_scratch_root(configured_session) == "hdfs:///shared/clicksieve-app1"
    )


def test_materialize_with_metric_returns_table_and_aggregate(spark):
    counts_df = spark.range(100).groupBy((col("id") % 7).alias("key")).count()
    materialized_df, max_count = scratch.materialize_with_metric(
        counts_df, F.max("count")
    )
    assert (materialized_df.count(), max_count) == (7, 15)
    empty_join_df = counts_df.join(counts_df.filter("count > 15").select("key"), "key")
    for empty_df in (empty_join_df, counts_df.limit(0)):
        assert scratch.materialize_with_metric(empty_df, F.max("count"))[1] == 0


def test_last_publish_target_is_absent_while_others_are_replaced(
    spark, tmp_path, monkeypatch
):
    targets = {
        "data": str(tmp_path / "far/data"),
        "record": str(tmp_path / "near/record"),
    }

    def publish(text: str) -> None:
        with publishing_at(spark, targets) as staging_paths:
            for staging_path in staging_paths.values():
                files.write_text_file(spark, staging_path, text)

    def spy_on_move(spark, source, target):
        if "/far/" in target:
            record_present.append(Path(targets["record"]).exists())
        original_move(spark, source, target)

    publish("old")
    record_present, original_move = [], files.move
    monkeypatch.setattr(files, "move", spy_on_move)
    publish("new")
    assert record_present == [False, False]
    assert [Path(target).read_text() for target in targets.values()] == ["new", "new"]


def test_writer_deletes_only_its_own_superseded_versions(spark, tmp_path):
    def write(commit_dir: str) -> None:
        for subdir in ("state", "log", f"users/bucket={version % 2}"):
            files.write_text_file(spark, f"{commit_dir}/{subdir}/{version}", "")

    for versions in (range(2), range(2, 8)):
        tables = VersionedTables(spark, str(tmp_path))
        for version in versions:
            tables.apply(str(version), write)
            tables.retire(["state"], ["users"])

    def list_versions(pattern: str) -> list[int]:
        return sorted(int(path.name) for path in tmp_path.glob(f"*/{pattern}/[0-9]"))

    assert list_versions("state") == [0, 1, 6, 7] and list_versions("users/*") == [
        0,
        1,
        5,
        6,
        7,
    ]
    assert list_versions("log") == list(range(8))


def test_ensure_deterministic_order_materializes_only_shuffled_input(spark):
    source_df = scratch.materialize(spark.range(10))
    broadcast_join_df = source_df.join(broadcast(spark.range(5)), "id")
    assert scratch.ensure_deterministic_order(broadcast_join_df) is broadcast_join_df
    deterministic_df = scratch.ensure_deterministic_order(source_df.repartition(3))
    assert tuples(deterministic_df) == tuples(source_df)
    assert not set(deterministic_df.inputFiles()) & set(source_df.inputFiles())


def test_shuffle_cleanup_stays_enabled_until_last_overlapping_job_ends(
    spark, configure
):
    configure(scratch._SHUFFLE_CLEANUP_KEY, "false")
    with ExitStack() as first_job, ExitStack() as second_job:
        first_job.enter_context(scratch.releasing_shuffles(spark))
        second_job.enter_context(scratch.releasing_shuffles(spark))
        first_job.close()
        assert spark.conf.get(scratch._SHUFFLE_CLEANUP_KEY) == "true"
    assert spark.conf.get(scratch._SHUFFLE_CLEANUP_KEY) == "false"
