"""The head of purchase text that lies in several files."""

from shelfrank.plans.quality import csv_head

COLUMNS = "t_dat,customer_id,article_id,price,sales_channel_id"


def test_head_follows_file_and_line_order(spark, tmp_path):
    for name, lines, width in (("part-2", range(5, 9), 1), ("part-1", range(5), 900)):
        rows = [f"2020-01-01,{'c' * width},00{k},0.1, 1" for k in lines]
        (tmp_path / f"{name}.csv").write_text("\n".join([COLUMNS, *rows]) + "\n")
    head = csv_head(spark, str(tmp_path), 7).collect()
    assert [r.article_id for r in head] == [f"00{k}" for k in range(7)]
    assert {r.sales_channel_id for r in head} == {" 1"}
