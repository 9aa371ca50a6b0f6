import re

import pytest

from cfdiflow.llm import host_trust

RULES = [("allow", "com", "/"), ("block", "bad.com", "/x/"), ("allow", "www.bad.com", "/x/"), ("block", "net", "/")]
URLS = ["http://A.com/", "https://bad.com/x/1?q", "https://m.bad.com/x/", "http://www.bad.com/x/y#z", "http://bad.com", "http://notbad.com/x/",
        "ftp://a.net/b", "no address", None, "", "x://", "http://org.example?com/", "HTTP://U:p@Ä.com:80/p?://q", "a\nb://c.net/d\ne"]


def plain(url):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = ("".join(c.lower() if "A" <= c <= "Z" else c for c in m[1]), m[2]) if m else ("", "")
    fit = [(len(h + p), h + p, v) for v, h, p in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, *(max(fit)[1:] if fit else (None, "allow"))


@pytest.fixture(scope="module")
def rules(spark):
    return spark.createDataFrame(RULES, "verdict string, host string, path string")


def test_rules_decide_by_host_and_path(spark, rules):
    pages = spark.createDataFrame([(i, u, None, 1) for i, u in enumerate([*URLS, URLS[0]])], "page_id bigint, url string, html string, host int")
    got = {r["page_id"]: tuple(r)[1:] for r in host_trust.judge_pages(pages, rules).collect()}
    assert got == {i: plain(u) for i, u in enumerate([*URLS, URLS[0]])}
    assert host_trust.judge_pages(pages.limit(0), rules).count() == 0


def test_links_decide_for_other_hosts(spark, rules):
    to = lambda *hosts: "".join(f'<a class="k" HREF="https://{h}/p">x</a>' for h in hosts)
    pages = spark.createDataFrame([
        (1, "http://a.com/", to("good.org", "GOOD.org")), (2, "http://good.org/", to("later.org")), (3, "http://later.org/", "<a href='/own'>"),
        (4, "http://spam.org/", to("a.net", "b.net")), (5, "http://a.net/", to("a.com")), (6, "http://b.net/", None),
        (7, "http://fan.org/", to("spam.org")), (8, "http://alone.org/", "")], "page_id bigint, url string, html string")
    got = {r["page_id"]: r["verdict"] for r in host_trust.judge_pages(pages, rules).collect()}
    assert got == {1: "allow", 2: "allow", 3: "allow", 4: "block", 5: "block", 6: "block", 7: "block", 8: "allow"}


def test_every_linker_of_a_blocked_host_is_blocked(spark, rules):
    to = lambda host: f'<a href="http://{host}/">x</a>'
    pages = [(0, "http://a.net/", None), (1, "http://known.org/", to("a.net")), (2, "http://reader.org/", to("known.org"))]
    pages += [(10 + i, f"http://farm{i}.org/", to("a.net")) for i in range(50)]
    pages += [(100 + i, f"http://fan{i}.org/", to("farm0.org")) for i in range(20)]
    # Hosts with allowed pages vouch for one of the linkers.
    pages += [(200 + i, f"http://c{i}.com/", to("known.org")) for i in range(5)]
    pages = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    got = {r["page_id"]: r["verdict"] for r in host_trust.judge_pages(pages, rules).collect()}
    assert {i for i, verdict in got.items() if verdict == "block"} == {0, *range(10, 60), *range(100, 120)}


def test_one_bad_link_among_many_blocks_no_host(spark, rules):
    to = lambda *hosts: "".join(f'<a href="http://{h}/">x</a>' for h in hosts)
    pages = spark.createDataFrame([
        (1, "http://honest.org/", to("a.net", *[f"good{i}.org" for i in range(500)])), (2, "http://a.net/", None),
        (3, "http://shady.org/", to("a.net", "b.net")), (4, "http://b.net/", "")], "page_id bigint, url string, html string")
    got = {r["page_id"]: r["verdict"] for r in host_trust.judge_pages(pages, rules).collect()}
    assert got == {1: "allow", 2: "block", 3: "block", 4: "block"}


def test_ranks_match_a_plain_iteration(spark):
    links = [("a", "b"), ("a", "c"), ("b", "c"), ("c", "a"), ("d", "c"), ("d", "e"), ("f", "e")]
    seeds = spark.createDataFrame([("a", 1.0, 0.0), ("c", 0.0, 0.5), ("e", 0.0, 1.0)], "host string, good double, bad double")
    got = {r["host"]: r for r in host_trust.propagate(seeds, spark.createDataFrame(links, "source string, target string")).collect()}
    d, good, bad = host_trust.DAMPING, {"a": 1.0}, {"c": 0.5, "e": 1.0}
    t, b, nodes = {}, {}, "abcdef"
    for _ in range(200):
        out = {n: [v for u, v in links if u == n] for n in nodes}
        passed = {n: b.get(n, 0) if b.get(n, 0) > t.get(n, 0) else (1 - d) * bad.get(n, 0) for n in nodes}
        t = {n: (1 - d) * good.get(n, 0) + d * sum(t.get(u, 0) / len(out[u]) for u, v in links if v == n) for n in nodes}
        b = {n: (1 - d) * bad.get(n, 0) + d * (sum(passed[v] for v in out[n]) / len(out[n]) if out[n] else 0) for n in nodes}
    for n in nodes:
        assert got[n]["trust"] == pytest.approx(t[n], abs=0.01) and got[n]["distrust"] == pytest.approx(b[n], abs=0.01)
