"""Physical plans: bytes are never shuffled, metadata scans prune content."""

import re

from slitflow import jobs


def formatted(df, capsys):
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def node_blocks(text):
    return re.split(r"\n(?=\(\d+\) )", text)


def test_image_bytes_never_shuffled(spark, sf01, capsys):
    for job in (jobs.campaign_run_summary, jobs.extract_spectra, jobs.decode_frames, jobs.frame_headers):
        plan = formatted(job(spark, sf01), capsys)
        assert "BroadcastHashJoin" in plan
        for block in node_blocks(plan):
            if re.match(r"\(\d+\) (Exchange|ShuffleQueryStage)", block):
                inputs = re.search(r"Input \[\d+\]: \[(.*)\]", block)
                assert inputs is None or "content" not in inputs.group(1), block


def test_metadata_jobs_do_not_read_content(spark, sf01, capsys):
    for job in (jobs.list_campaign, jobs.ignored_paths, jobs.image_params, jobs.campaign_manifest_by_night):
        plan = formatted(job(spark, sf01), capsys)
        for schema in re.findall(r"ReadSchema: (struct<.*>)", plan):
            assert "content" not in schema


def test_catalog_is_broadcast(spark, sf01, capsys):
    plan = formatted(jobs.resolve_targets(spark, sf01), capsys)
    assert "BroadcastExchange" in plan


def test_sliced_broadcast_gives_the_same_products(spark, sf01):
    from slitflow.operators.frames import decode_work
    from slitflow.operators.listing import campaign_images
    from slitflow.sources import tables as src
    raw = src.read_raw_frames(spark, sf01)
    work = campaign_images(raw).select("path", "modification_time", "copy", "night", "tag")
    whole = decode_work(work, raw, {"cards"})
    sliced = decode_work(work, raw, {"cards"}, limit_bytes=2_000)
    key = lambda df: sorted((r["path"], r["valid"], r["width"], len(r["cards"] or [])) for r in df.collect())
    assert key(sliced) == key(whole)
    assert len(key(whole)) == work.count()
    no_ids = raw.drop("delivery_file", "delivery_row")
    fallback = decode_work(work.drop("copy"), no_ids, {"cards"}, limit_bytes=2_000)
    assert key(fallback) == key(whole)
