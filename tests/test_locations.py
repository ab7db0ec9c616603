"""Jobs with outputs, progress and text files where the caller wants them."""

import shutil

import pytest

from tests.compare import assert_same
from tideline.__main__ import main
from tideline.plans import ingest, text
from tideline.sources.tables import read_table
from tideline.sources.topics import messages
from tideline.streaming import jobs


def test_streams_go_on_from_their_folder(spark, data_root, tmp_path):
    """The second run takes in only what is new, and a third finds nothing to do."""
    feeds = tmp_path / "feeds"
    for name in ("click_log", "text_lines"):
        first, second = read_table(spark, f"{data_root}/sf0.001", name).randomSplit([0.5, 0.5], seed=3)
        first.coalesce(1).write.parquet(f"{feeds}/{name}.parquet")
        second.coalesce(1).write.parquet(f"{tmp_path}/later/{name}")
    runs = {"click_log": jobs.click_archive_stream, "text_lines": jobs.word_count_stream}
    begun = {name: job(spark, str(feeds), out=f"{tmp_path}/{name}").count() for name, job in runs.items()}
    for name in runs:
        for part in (tmp_path / "later" / name).glob("*.parquet"):
            shutil.copy(part, feeds / f"{name}.parquet")
    for _ in range(2):
        clicks, words = [job(spark, str(feeds), out=f"{tmp_path}/{name}") for name, job in runs.items()]
        assert 0 < begun["click_log"] < clicks.count()
        assert_same(clicks, f"{data_root}/sf0.001", jobs.CLICK_ARCHIVE_SQL)
        assert_same(words, f"{data_root}/sf0.001", text.WORD_COUNTS_SQL)


def test_text_files_give_the_rows_of_the_line_feed(spark, data_root, tmp_path):
    folder, logs = f"{data_root}/sf0.001", f"{tmp_path}/logs"
    read_table(spark, folder, "behavior_lines").select("value").where("value IS NOT NULL").write.text(logs, lineSep="\n")
    ranked = tmp_path / "ranked"
    assert main(["hot_items_csv_job", folder, str(ranked), "--set", f"lines={logs}", "--set", f"out={tmp_path}/job"]) == 0
    assert_same(spark.read.parquet(str(ranked)), folder, ingest.TOP3_ITEMS_FROM_CSV_LINES_SQL)
    landed = jobs.behavior_landing_stream(spark, folder, f"{tmp_path}/landed", logs)
    without_number = f"SELECT user_id, item_id, category_id, behavior, ts FROM ({ingest.GOOD_BEHAVIOR_LINES_SQL})"
    assert_same(landed.drop("seq"), folder, without_number)


def test_existing_output_is_never_replaced(spark, data_root, tmp_path):
    ingest.ingest_behavior_csv(spark, f"{data_root}/sf0.001", str(tmp_path / "rows"))
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        ingest.ingest_behavior_csv(spark, f"{data_root}/sf0.001", str(tmp_path / "rows"))


def test_unknown_settings_are_refused(capsys):
    with pytest.raises(SystemExit):
        main(["word_count", "feeds", "result", "--set", "out=/x"])
    assert "takes no" in capsys.readouterr().err


def test_messages_keep_lines_as_stored(spark):
    lines = ["a,b", "", " x ", None, "a,b"]
    out = messages(spark.createDataFrame([(v,) for v in lines], "value string")).collect()
    assert [r["value"] for r in out] == lines and all(r["key"] is None for r in out)
