from tabular_spark.sources import text_logs


def test_bad_lines_are_quarantined_with_a_reason(spark, tmp_path):
    # Made-up log lines, some of them broken.
    views = ['a"1\t20251101\t120000\tp\\1\t1\t1\t0', "b \t20251101\t120000\tp1\t\t2\t1", "b\t20251101\t120000\tp1\tx\t2\t1",
             "b\t20251101\t120000\tp1\t1\t2", "b\t20251101\t120000\tp1\t1\t2\t99999999999", "", "b\t20251101\t120000\tp1\t1\t 2\t1"]
    reactions = ['a"1\tp\\1\t2\t20251101120001', "b \tp1\t\t20251101120001"]
    for name, lines in (("views", views), ("reactions", reactions)):
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    found = text_logs.engagement_from_lines(spark, f"{tmp_path}/views", f"{tmp_path}/reactions", f"{tmp_path}/bad")
    assert sorted((r.dev_id, r.post_id, r.view_n, r.click_n, r.label) for r in found.collect()) == [('a"1', "p\\1", 1, 0, 2), ("b ", "p1", 2, 1, 0)]
    bad = {name: sorted(r.reason for r in spark.read.parquet(f"{tmp_path}/bad/{name}").collect()) for name in ("pageviews", "reactions")}
    assert bad == {"pageviews": ["bad_post_type", "bad_stat_click", "bad_stat_view", "wrong_field_count", "wrong_field_count"],
                   "reactions": ["bad_praise"]}
