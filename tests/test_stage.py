import gzip
import hashlib

import pytest

from tests.support import bag, csv_line, create_df, sale, session_settings
from tillhouse.schemas import STAGE_LINES
from tillhouse.sources.feeds import NEW_SALES
from tillhouse.sources.files import Folder
from tillhouse.sources.loader import load_feed
from tillhouse.sources.stage import (
    list_stage,
    find_duplicate_files,
    write_lines_to_stage,
)
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.files import FileLoad

LINES = [
    ("a/b", "x y+%41.csv", 2, " café "),
    ("a/b", "x y+%41.csv", 1, ""),
    ("c", "z.csv", 1, '"' * 5000),
]
CONTENTS = {
    ("a/b", "x y+%41.csv"): "\r\n café \r\n".encode(),
    ("c", "z.csv"): b'"' * 5000 + b"\r\n",
}


@pytest.fixture
def stage(spark, tmp_path):
    stage_dir = tmp_path / "my stage"
    write_lines_to_stage(create_df(spark, LINES, STAGE_LINES), str(stage_dir))
    return stage_dir


def test_staged_files_preserve_line_content(stage):
    assert {
        (folder, name): (stage / folder / name).read_bytes()
        for folder, name in CONTENTS
    } == CONTENTS


@pytest.mark.parametrize("max_bytes_in_memory", [10**6, 100, 0])
def test_in_memory_and_chunked_checksums_match(spark, stage, max_bytes_in_memory):
    expected = [
        (*file, len(content), hashlib.md5(content).hexdigest())
        for file, content in CONTENTS.items()
    ]
    assert bag(list_stage(spark, str(stage), max_bytes_in_memory)) == bag(expected)


def test_upload_does_not_overwrite_existing_file(spark, stage):
    with pytest.raises(FileExistsError):
        write_lines_to_stage(
            create_df(spark, [("c", "z.csv", 1, "other")], STAGE_LINES), str(stage)
        )
    assert (stage / "c" / "z.csv").read_bytes() == CONTENTS["c", "z.csv"]


def test_upload_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(ValueError, match="outside the stage"):
        write_lines_to_stage(
            create_df(spark, [("..", "z.csv", 1, "text")], STAGE_LINES),
            str(tmp_path / "stage"),
        )
    assert not (tmp_path / "z.csv").exists()


def sales_to_stage_lines(file_name: str, num_sales: int) -> list[tuple]:
    lines = ["header", *(csv_line(sale(sale_id)) for sale_id in range(num_sales))]
    return [
        (NEW_SALES.folder, file_name, line_no, text)
        for line_no, text in enumerate(lines, start=1)
    ]


@pytest.mark.parametrize("lines_per_part", [100, 2])
def test_file_is_listed_and_loaded_as_one_regardless_of_name_or_part_count(
    spark, warehouse, tmp_path, lines_per_part
):
    names = [
        "2026-10-28T01:00.csv",
        "_2026.csv",
        "2026.csv.gz",
        "2026.csv.from-line-5",
        "~a~5",
        "é/ *+%.csv",
        ".",
        "",
    ]
    stage = str(tmp_path / "stage")
    lines = [line for name in names for line in sales_to_stage_lines(name, 4)]
    write_lines_to_stage(create_df(spark, lines, STAGE_LINES), stage, lines_per_part)

    content = "".join(
        f"{line[-1]}\r\n" for line in sales_to_stage_lines("", 4)
    ).encode()
    expected_listing = [
        (NEW_SALES.folder, name, len(content), hashlib.md5(content).hexdigest())
        for name in names
    ]
    assert bag(list_stage(spark, stage)) == bag(expected_listing)
    expected_records = bag(
        (name, sale_id + 2, *sale(sale_id)) for name in names for sale_id in range(4)
    )
    assert bag(load_feed(warehouse, stage, NEW_SALES).rows) == expected_records
    streaming_job = FileLoad(
        Warehouse(spark, str(tmp_path / "streamed")), stage, NEW_SALES
    )
    assert bag(streaming_job.run(streaming_job.lines()).result()) == expected_records


def test_interrupted_upload_does_not_expose_partial_file(
    spark, warehouse, tmp_path, monkeypatch
):
    stage = str(tmp_path / "stage")
    lines = create_df(
        spark,
        sales_to_stage_lines("long", 5) + sales_to_stage_lines("short", 1),
        STAGE_LINES,
    )
    original_move = Folder.move

    def fail_on_last_part(folder, name, new_name):
        if new_name.endswith("~5"):
            raise OSError("stopped")
        original_move(folder, name, new_name)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Folder, "move", fail_on_last_part)
        write_lines_to_stage(lines, stage, lines_per_part=2)
    assert bag(load_feed(warehouse, stage, NEW_SALES).rows.select("file_name")) == {
        ("short",): 1
    }
    write_lines_to_stage(lines, stage, lines_per_part=2, resume=True)
    assert bag(load_feed(warehouse, stage, NEW_SALES).rows.select("file_name")) == {
        ("long",): 5
    }


def test_checksums_handle_arbitrary_bytes_across_input_partitions(spark, tmp_path):
    files = {
        "marked": b"\xef\xbb\xbfa\r\nb",
        "binary": bytes(range(256)) * 40 + b"\n\n",
        "a.gz": gzip.compress(b"a"),
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        listing = bag(list_stage(spark, str(tmp_path), max_bytes_in_memory=0))
    assert listing == bag(
        ("", name, len(content), hashlib.md5(content).hexdigest())
        for name, content in files.items()
    )


def test_duplicate_files_require_same_folder_and_same_ordered_lines(spark):
    files = {
        ("a", "1"): "xy",
        ("a", "2"): "yx",
        ("a", "3"): "xy",
        ("a", "4"): "xyy",
        ("b", "5"): "xy",
    }
    lines = [
        (*file, line_no, text)
        for file, texts in files.items()
        for line_no, text in enumerate(texts, start=1)
    ]
    assert find_duplicate_files(create_df(spark, lines, STAGE_LINES)).collect() == [
        ("a", "3", "1", 6)
    ]
