import base64
import gzip
import hashlib
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from patronage.llm import queries, url_filter, warc
from patronage.llm.url_filter import ALLOW, BLOCK, Rule
from patronage.sources.local import create_local_dataframe
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm import corpus

SEED_SCHEMA = "host string, trust double, distrust double"


def pages(spark, rows):
    """Build a pages DataFrame with extra columns to expose name collisions. All URLs and pages are synthetic."""
    colliding_columns = {
        name: F.lit("clash") for name in ("host", "verdict", "payload", "best")
    }
    return create_local_dataframe(
        spark, list(rows), "page_id long, url string, html string"
    ).withColumns(colliding_columns)


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def test_parses_urls_and_applies_longest_matching_rule(spark):
    cases = {
        "http://A.Example.NET/en/X?q=/de/#f": (
            "a.example.net",
            "/en/X",
            "example.net/en/",
            ALLOW,
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", BLOCK),
        "ftp://net/": ("net", "/", "net/", BLOCK),
        "https://example.com/de/\n://x": (
            "example.com",
            "/de/\n://x",
            "example.com/de/",
            BLOCK,
        ),
        "://É.org/fr/": ("É.org", "/fr/", "org/fr/", ALLOW),
        "http://bare.net?x=/": ("bare.net", "", None, ALLOW),
        "http://port.net:80/": ("port.net:80", "/", None, ALLOW),
        "http://internet/": ("internet", "/", None, ALLOW),
        "example.net/en/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    classified_df = url_filter.classify_urls(
        pages(spark, [(None, url, None) for url in cases] * 2), queries.URL_RULES
    )
    assert_rows_equal(
        classified_df.select("host", "path", "rule", "verdict"), [*cases.values()] * 2
    )


def test_hosts_linking_to_blocked_hosts_are_blocked_unless_trusted(spark, either_join):
    rows = [
        (1, "http://spam.test/", None),
        (
            2,
            "http://farm.test/",
            "<p>" * 50_000 + '<A class="x" HREF="https://SPAM.test/buy">',
        ),
        (
            3,
            "http://good.test/",
            "<a href=//cited.test>a</a> <a href='/own'> <img src='http://spam.test/'>",
        ),
        (4, "http://cited.test/", '<a href="http://scam.test?x">'),
        (
            5,
            "http://alone.test/",
            '<a data-href="http://spam.test/"> <a href="http://alone.test/2">',
        ),
        (6, None, '<a href="http://spam.test/">'),
    ]
    seeds_df = create_local_dataframe(
        spark, [("Scam.test", 0.0, 1.0), (None, 1.0, None)], SEED_SCHEMA
    )
    classified_df = url_filter.classify_urls(
        pages(spark, rows),
        [Rule(BLOCK, "spam.test"), Rule(ALLOW, "good.test")],
        seeds_df,
    )
    verdicts = [
        (1, BLOCK, 0, 1),
        (2, BLOCK, 0, 0.85),
        (3, ALLOW, 1, 0.7225),
        (4, ALLOW, 0.85, 0.85),
    ]
    expected = [
        (n, verdict, float(trust), float(distrust))
        for n, verdict, trust, distrust in verdicts
    ]
    assert_rows_equal(
        classified_df.drop("host", "path", "rule"),
        [*expected, (5, ALLOW, 0.0, 0.0), (6, ALLOW, 0.0, 0.0)],
    )


@pytest.mark.parametrize("unlinked", [0, 5000])
def test_unlinked_blocked_hosts_do_not_affect_link_chain_verdicts(spark, unlinked):
    chain = ["spam.net", "a.com", "b.com", "c.com", "d.com", "e.com"]
    rows = [
        (hop, f"http://{chain[hop]}/", f'<a href="http://{chain[hop - 1]}/">')
        for hop in range(1, 6)
    ]
    rows += [
        (0, "http://spam.net/", None),
        *((None, f"http://idle{n}.net/", None) for n in range(unlinked)),
    ]
    classified_df = url_filter.classify_urls(
        pages(spark, rows), queries.URL_RULES
    ).filter(F.col("page_id").isNotNull())
    expected = [
        (host, BLOCK if hop <= 4 else ALLOW, 0.85**hop)
        for hop, host in enumerate(chain)
    ]
    assert_rows_equal(classified_df.select("host", "verdict", "distrust"), expected)


def test_low_threshold_increases_score_precision(spark):
    rows = [
        (1, "http://a.test/", '<a href="http://faint.test/">'),
        (2, "http://b.test/", '<a href="http://a.test/">'),
    ]
    seeds_df = create_local_dataframe(
        spark, [("faint.test", 0.0, 1e-4), ("idle.test", 0.0, 1.0)], SEED_SCHEMA
    )
    classified_df = url_filter.classify_urls(
        pages(spark, rows), [], seeds_df, threshold=5e-5
    )
    assert_rows_equal(
        classified_df.select("host", "verdict"), [("a.test", BLOCK), ("b.test", BLOCK)]
    )


def test_small_scores_accumulating_in_cycle_converge_within_tolerance(spark):
    leaves = [f"leaf{index}" for index in range(2000)]
    edges = [*((leaf, "a") for leaf in leaves), ("a", "b"), ("b", "a")]
    seed_rows = [("idle", 1e6, 0.0), *((leaf, 5e-4, 0.0) for leaf in leaves)]
    links_df = create_local_dataframe(spark, edges, "source string, target string")
    seeds_df = create_local_dataframe(spark, seed_rows, SEED_SCHEMA)
    trust = dict(
        url_filter.propagate_trust(links_df, seeds_df, damping=0.6)
        .select("host", "trust")
        .collect()
    )
    assert [trust.get("a"), trust.get("b")] == pytest.approx(
        [0.6 / (1 - 0.6**2), 0.6**2 / (1 - 0.6**2)], abs=1e-3
    )


@pytest.mark.parametrize("distrust", [float("inf"), float("nan")])
def test_rejects_non_finite_seed_scores(spark, distrust):
    links_df = create_local_dataframe(
        spark, [("a", "b"), ("b", "a")], "source string, target string"
    )
    with pytest.raises(ValueError, match="finite"):
        url_filter.propagate_trust(
            links_df, create_local_dataframe(spark, [("a", 0.0, distrust)], SEED_SCHEMA)
        )


def test_propagation_solves_the_pagerank_equations(spark):
    rng = np.random.default_rng(1)
    adjacency = (rng.random((25, 25)) < 0.15) & ~np.eye(25, dtype=bool)
    seed_scores = rng.random((25, 2)) * (rng.random((25, 2)) < 0.2)
    links_df = create_local_dataframe(
        spark,
        [(str(a), str(b)) for a, b in np.argwhere(adjacency)],
        "source string, target string",
    )
    seeds_df = create_local_dataframe(
        spark,
        [(str(n), *row) for n, row in enumerate(seed_scores.tolist())],
        SEED_SCHEMA,
    )
    actual = np.zeros((25, 2))
    for row in url_filter.propagate_trust(links_df, seeds_df, damping=0.5).collect():
        actual[int(row.host)] = row.trust, row.distrust
    for column, matrix in enumerate((adjacency, adjacency.T)):
        transitions = matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        assert actual[:, column] == pytest.approx(
            np.linalg.solve(np.eye(25) - 0.5 * transitions.T, seed_scores[:, column]),
            abs=2e-3,
        )


def test_salted_hub_propagates_to_each_neighbor_once(spark, no_broadcast):
    leaves = [f"leaf{index}" for index in range(50)]
    edges = [
        *(("portal", leaf) for leaf in leaves),
        *((leaf, "spam") for leaf in leaves),
    ]
    seeds_df = create_local_dataframe(
        spark, [("portal", 1.0, 0.0), ("spam", 0.0, 1.0)], SEED_SCHEMA
    )
    scores_df = url_filter.propagate_trust(
        create_local_dataframe(spark, edges, "source string, target string"),
        seeds_df,
        damping=0.5,
    )
    assert_rows_equal(
        scores_df,
        [
            ("portal", 1.0, 0.25),
            ("spam", 0.25, 1.0),
            *((leaf, 0.01, 0.01) for leaf in leaves),
        ],
    )


def test_non_seed_hub_propagates_to_all_salt_buckets(spark, no_broadcast, monkeypatch):
    monkeypatch.setattr(url_filter, "HOPS_PER_SUM", 1)
    leaves = [f"leaf{index}" for index in range(50)]
    links_df = create_local_dataframe(
        spark,
        [("seed", "hub"), *(("hub", leaf) for leaf in leaves)],
        "source string, target string",
    )
    scores_df = url_filter.propagate_trust(
        links_df,
        create_local_dataframe(spark, [("seed", 1.0, 0.0)], SEED_SCHEMA),
        damping=0.5,
    )
    assert_rows_equal(
        scores_df.drop("distrust"),
        [("seed", 1.0), ("hub", 0.5), *((leaf, 0.005) for leaf in leaves)],
    )


def test_hop_stores_only_deltas_and_does_not_shuffle_edges(spark, monkeypatch):
    original_hop, hop_stats = url_filter._hop, []

    def spy_hop(deltas_df, graph, damping):
        propagated_df = original_hop(deltas_df, graph, damping)
        propagated_df.collect()
        plan = propagated_df._jdf.queryExecution().executedPlan().toString()
        hop_stats.append(
            (deltas_df.count(), plan.split("InMemoryTableScan")[0].count("Exchange"))
        )
        return propagated_df

    monkeypatch.setattr(url_filter, "_hop", spy_hop)
    links_df = create_local_dataframe(
        spark, list(zip("abc", "bcd", strict=True)), "source string, target string"
    )
    seeds_df = create_local_dataframe(
        spark, [(host, 1.0, 0.0) for host in ("a", *map(str, range(99)))], SEED_SCHEMA
    )
    url_filter.propagate_trust(links_df, seeds_df)
    assert hop_stats[:3] == [(100, 1), (1, 1), (1, 1)]


def test_archives_deduplicate_payloads_and_round_trip(spark, tmp_path, either_join):
    embedded_header = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"
    htmls = [*corpus.EDGE_CASE_TEXTS, embedded_header] * 2 + ["crowd"] * 45
    rows = [
        (100 - index, f"http://a.test/é{index}\r\nX: y", html)
        for index, html in enumerate(htmls)
    ]
    rows += [(None, None, "crowd"), (None, "", "alone")]
    warc.write_archives(
        warc.pages_to_captures(pages(spark, rows)), str(tmp_path / "out")
    )
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in rows]
    expected = []
    for page_id, payload in payloads:
        first_id = min(
            (
                other_id
                for other_id, other_payload in payloads
                if other_payload == payload and other_id is not None
            ),
            default=None,
        )
        type_and_ref = (
            ("response", None) if page_id == first_id else ("revisit", first_id)
        )
        expected.append(
            (page_id, payload, len(payload), digest(payload), *type_and_ref)
        )
    records_df = warc.resolve_revisits(warc.read_archives(spark, str(tmp_path / "out")))
    columns = [
        "page_id",
        "payload",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    ]
    assert_rows_equal(records_df.select(columns), expected)
    assert records_df.select("record_id").distinct().count() == len(rows)
    archive_bytes = b"".join(
        gzip.decompress(file.read_bytes()) for file in (tmp_path / "out").glob("*.gz")
    )
    assert archive_bytes.count(b"crowd") == 1
    assert archive_bytes.startswith(
        b"WARC/1.1\r\nWARC-Type: "
    ) and archive_bytes.endswith(b"\r\n\r\n")


def test_small_payloads_and_duplicate_rows_remain_response_records(spark, tmp_path):
    rows = [
        (1, "u", "ab"),
        (2, "u", "ab"),
        (3, "u", "abc"),
        (3, "u", "abc"),
        (4, "u", "abc"),
    ]
    warc.write_archives(
        warc.pages_to_captures(pages(spark, rows)),
        str(tmp_path / "out"),
        min_revisit_bytes=3,
    )
    records_df = warc.resolve_revisits(
        warc.read_archives(spark, str(tmp_path / "out"), payloads=False)
    )
    assert_rows_equal(
        records_df.select("page_id", "refers_to"),
        [(1, None), (2, None), (3, None), (3, None), (4, 3)],
    )


def make_warc_record(
    record_type: str,
    url: str,
    payload: bytes,
    body: bytes,
    declared_digest: str = "",
    refers_to: str = "",
) -> bytes:
    block = b"HTTP/1.1 200 OK\r\n\r\n" + body
    headers = f"warc-type: {record_type}\r\nWARC-Target-URI: {url}\r\nWARC-Date: 2020-01-01T00:00:00Z\r\n"
    headers += f"WARC-Record-ID: <urn:{url}>\r\nContent-Type: application/http;\r\n msgtype=response\r\n"
    headers += (
        f"WARC-Payload-Digest: {declared_digest or f'sha1:{digest(payload)}'}\r\n"
    )
    headers += f"WARC-Refers-To: <urn:{refers_to}>\r\n" if refers_to else ""
    return (
        f"WARC/1.0\r\n{headers}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def test_deduplicates_external_archives(spark, tmp_path):
    image = bytes(range(256))
    (tmp_path / "in").mkdir()
    gzip_file_records = [
        make_warc_record("request", "q", b"", b""),
        make_warc_record("response", "b", image, image),
    ]
    (tmp_path / "in" / "1.warc.gz").write_bytes(
        b"".join(map(gzip.compress, gzip_file_records))
    )
    plain_file_records = [
        ("response", "c", image, image),
        ("revisit", "a", image, b""),
        ("revisit", "lost", b"gone", b""),
    ]
    (tmp_path / "in" / "2.warc").write_bytes(
        b"".join(make_warc_record(*record) for record in plain_file_records)
    )
    orphans_df = warc.deduplicate_archives(
        spark, str(tmp_path / "in"), str(tmp_path / "out")
    )
    assert_rows_equal(orphans_df.select("url"), [("lost",)])
    records_df = warc.read_archives(spark, str(tmp_path / "out"))
    is_passthrough = F.col("url").isin("q", "lost")
    captures_df = records_df.filter(~is_passthrough).select(
        "url", "record_type", "payload"
    )
    assert_rows_equal(
        captures_df,
        [("a", "response", image), ("b", "revisit", None), ("c", "revisit", None)],
    )
    assert_rows_equal(
        records_df.filter(is_passthrough).select("raw"),
        [(gzip_file_records[0],), (make_warc_record(*plain_file_records[2]),)],
    )
    assert all(row.record_id == f"<urn:{row.url}>" for row in records_df.collect())


def test_reads_gzip_archives_in_chunks_regardless_of_payload_content(spark, tmp_path):
    rng = random.Random(3)
    max_length_key = "spark.sql.sources.binaryFile.maxLength"
    fragments = [
        b"WARC/",
        b"WARC",
        b"W",
        b"WAR",
        b"/",
        b"\r\n",
        b"\xff\x00",
        b"\xef\xbb\xbf",
    ]
    payloads = {
        str(n): b"".join(rng.choices(fragments, k=rng.choice([0, 3, 40_000])))
        for n in range(60)
    }
    records = [
        make_warc_record("response", url, payload, payload)
        for url, payload in payloads.items()
    ]
    (tmp_path / "members.warc.gz").write_bytes(
        b"".join(gzip.compress(r) + gzip.compress(b"") for r in records)
    )
    (tmp_path / "solid.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    (tmp_path / "unmarked").write_bytes(
        gzip.compress(make_warc_record("response", "u", b"x", b"x"))
    )
    spark.conf.set(max_length_key, 10_000)
    try:
        actual = collect_rows(
            warc.read_archives(spark, str(tmp_path)).select("url", "payload")
        )
    finally:
        spark.conf.unset(max_length_key)
    assert sorted(actual) == sorted([*payloads.items(), *payloads.items(), ("u", b"x")])


def test_truncated_gzip_archive_raises(spark, tmp_path):
    # Deliberately corrupted for the test.
    member = gzip.compress(make_warc_record("response", "a", b"whole", b"whole"))
    (tmp_path / "bad.warc.gz").write_bytes(member + member[:15])
    with pytest.raises(Exception, match="bad.warc.gz"):
        warc.read_archives(spark, str(tmp_path)).collect()


def test_revisits_resolve_by_any_digest_format_or_record_id(spark, tmp_path):
    sha256_hash = hashlib.sha256(b"one")
    md5_hex = hashlib.md5(b"two").hexdigest()
    records = [
        ("response", "1", b"one", b"one"),
        ("response", "2", b"two", b"two", f"md5:{md5_hex}"),
        ("resource", "note", b"kept", b"kept"),
        ("revisit", "hex", b"", b"", f"SHA-1:{hashlib.sha1(b'one').hexdigest()}"),
        ("revisit", "sha256", b"", b"", f"sha256:{sha256_hash.hexdigest()}"),
        (
            "revisit",
            "padded",
            b"",
            b"",
            f"sha256:{base64.b32encode(sha256_hash.digest()).decode()}",
        ),
        ("revisit", "declared", b"", b"", f"MD5:{md5_hex.upper()}"),
        ("revisit", "named", b"", b"", "unheard-of:XYZ", "2"),
        ("revisit", "misnamed", b"one", b"", "", "2"),
    ]
    (tmp_path / "a.warc").write_bytes(
        b"".join(make_warc_record(*record) for record in records)
    )
    resolved_df = warc.resolve_revisits(
        warc.read_archives(spark, str(tmp_path))
    ).filter("resolved")
    expected = {
        b"one": ["1", "hex", "sha256", "padded", "misnamed"],
        b"two": ["2", "declared", "named"],
    }
    rows = [
        (url, payload, digest(payload))
        for payload, urls in expected.items()
        for url in urls
    ]
    assert_rows_equal(
        resolved_df.select("url", "payload", "payload_digest"),
        [*rows, ("note", None, digest(b"kept"))],
    )


def test_writes_one_gzip_member_per_record_and_respects_max_bytes(spark, tmp_path):
    rows = [(page_id, "u", corpus.make_text(page_id, 100)) for page_id in range(60)]
    warc.write_archives(
        warc.pages_to_captures(pages(spark, rows).coalesce(1)),
        str(tmp_path / "out"),
        max_bytes=5000,
    )
    archives = [file.read_bytes() for file in (tmp_path / "out").glob("*.warc.gz")]
    members = []
    for remaining in archives:
        while remaining:
            members.append(
                (decompressor := zlib.decompressobj(wbits=31)).decompress(remaining)
            )
            remaining = decompressor.unused_data
    assert len(archives) > 5 and max(map(len, archives)) <= 5000
    assert [member.count(b"WARC/1.1\r\n") for member in members] == [1] * 60
    large_record = random.Random(1).randbytes(4096) * 4097
    assert (compressed := warc._gzip_record(large_record)).endswith(
        b"\0"
    ) and gzip.decompress(compressed) == large_record


def test_archives_and_classifies_all_pages_in_data_dir(spark, small_dir):
    rows = collect_rows(
        spark.read.parquet(f"{small_dir}/pages.parquet").select(
            "page_id", "url", "html"
        )
    )
    first_ids = {html: page_id for page_id, _, html in sorted(rows, reverse=True)}
    types_and_refs = {
        n: ("response", None) if first_ids[html] == n else ("revisit", first_ids[html])
        for n, _, html in rows
    }
    expected_records = [
        (n, len(html.encode()), digest(html.encode()), *types_and_refs[n])
        for n, _, html in rows
    ]
    assert_rows_equal(queries.archived_pages(spark, small_dir), expected_records)

    expected_verdicts = []
    for page_id, url, _ in rows:
        host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
        matching_rules = [
            r
            for r in queries.URL_RULES
            if f".{host.lower()}".endswith(f".{r.host}") and path.startswith(r.path)
        ]
        longest_rule = max(
            matching_rules, key=lambda rule: len(rule.name), default=None
        )
        expected_verdicts.append(
            (
                page_id,
                host.lower(),
                path,
                longest_rule and longest_rule.name,
                longest_rule and longest_rule.verdict,
            )
        )
    verdicts_df = queries.url_verdicts(spark, small_dir)
    assert_rows_equal(
        verdicts_df.select(
            "page_id",
            "host",
            "path",
            "rule",
            F.when(F.isnotnull("rule"), F.col("verdict")),
        ),
        expected_verdicts,
    )


def test_block_rule_overrides_allow_rule_of_equal_length(spark):
    rules = [Rule(ALLOW, "a.test", "/"), Rule(BLOCK, "test", "/x/")]
    assert (
        url_filter.classify_urls(pages(spark, [(1, "http://a.test/x/", None)]), rules)
        .first()
        .verdict
        == BLOCK
    )


@pytest.mark.parametrize(
    ("stored", "cut", "message"),
    [(b"whole", -7, "ends inside"), (b"wrong", None, "not match")],
)
def test_corrupt_archive_raises(spark, tmp_path, stored, cut, message):
    # Deliberately corrupted for the test.
    (tmp_path / "bad.warc").write_bytes(
        make_warc_record("response", "a", b"whole", stored)[:cut]
    )
    with pytest.raises(Exception, match=message):
        warc.read_archives(spark, str(tmp_path)).collect()
