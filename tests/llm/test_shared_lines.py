"""Lines on many sites against exact distinct counts."""

from vitalpanel.llm.boilerplate import PARTS, remove_boilerplate, shared_lines


def test_sites_are_counted_once_each_near_the_threshold(spark):
    """A line repeated on few sites stays, whatever its rows are; one on enough sites is shared."""
    rows = [(line, f"site{i % line}" if i % line else None, i % PARTS) for line in (1, 2, 9, 10, 11, 40) for i in range(400)]
    found = shared_lines(spark.createDataFrame(rows, "line long, site string, part int"), min_sites=10)
    assert sorted(row.line for row in found.collect()) == [10, 11, 40]


def test_all_but_copies_lose_shared_lines(spark):
    """Documents on twelve sites share a passage; whether it goes depends on how much text of their own they have."""
    passage = "\n".join(f"line {i} of a passage that stands on many sites" for i in range(10))
    own = {"copy": "", "near copy": "\nfew own words", "page": "\n" + "own words of this page " * 12}
    rows = [(n * 100 + i, passage + (text and f"{text} {i}"), f"site{i}") for n, text in enumerate(own.values()) for i in range(12)]
    cleaned = remove_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    texts = {row.doc_id: (row.text, row.lines_removed) for row in cleaned.collect()}
    for doc_id, text, _ in rows:
        assert texts[doc_id] == ((text.split("\n")[-1], 10) if doc_id >= 200 else (text, 0))


def test_marked_documents_are_joined_alike_at_every_size(spark, capsys):
    """The marks of a small table are joined as those of a large one are, not sent whole to every executor."""
    docs = spark.createDataFrame([(i, "a line on every site", f"site{i}") for i in range(12)], "doc_id long, text string, source string")
    remove_boilerplate(docs).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
