import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from seismart.llm import frames
from seismart.llm.frames import index_by_storage_order
from tests.llm.support import make_corpus


def collect_doc_positions(documents) -> list[tuple]:
    return sorted(
        map(
            tuple,
            index_by_storage_order(documents)
            .select("position", "document.doc_id")
            .collect(),
        )
    )


@pytest.mark.parametrize("broadcast_rows", [0, frames.BROADCAST_ROWS])
def test_storage_order_follows_part_numbers_not_file_sizes(
    spark, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", broadcast_rows)
    ids_by_part = {
        "00000": [7],
        "00001": [],
        "99999": [None, 3, 3],
        "100000": list(range(500, 0, -1)),
    }
    for part_number, ids in ids_by_part.items():
        column = pa.array(ids, pa.int64())
        table = pa.table({"doc_id": column, "_metadata": column, "file": column})
        pq.write_table(
            table, tmp_path / f"part-{part_number}.parquet", row_group_size=64
        )
    expected = list(enumerate(doc_id for ids in ids_by_part.values() for doc_id in ids))
    assert collect_doc_positions(spark.read.parquet(str(tmp_path))) == expected


def test_storage_order_of_in_memory_dataframe(spark):
    documents = make_corpus(spark, [(2, "b"), (None, None), (3, ""), (2, "b")])
    assert collect_doc_positions(documents.orderBy("doc_id")) == [
        (0, None),
        (1, 2),
        (2, 2),
        (3, 3),
    ]
    assert collect_doc_positions(make_corpus(spark, [])) == []
