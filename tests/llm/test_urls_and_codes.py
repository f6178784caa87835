"""Address verdicts and vector codes against plain versions of both."""

from __future__ import annotations

import numpy as np
import pytest

from basketmine.llm import url_reputation, vector_codes

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
# Invented addresses, odd ones included.
URLS = ["http://a.example.net/en/1", "https://a.example.net/de/1", "HTTP://A.Example.COM/de/x?q=/y#z", "http://example.com/den", None, "",
        "no scheme", "http://example.org/fr/2", "http://example.org", "ftp://x.net?a=1", "http://xnet/fr/", "://", "http://u@b.co.uk:80/p://q",
        "http://ÄB.example.com/de/", "http://c.org/fr/\n#", "x" * 100_000 + "://long.net/", "http://a.example.net/en/1"]


def _plain(url):
    if url is None or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1]
    end = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
    host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in rest[:end])
    path = rest[end:].split("?")[0].split("#")[0]
    fits = [r for r in RULES if ("." + host).endswith("." + r.split("/")[0]) and path.startswith(r[r.index("/"):])]
    return host, path, max(fits, key=len, default=None)


def test_hosts_paths_and_rules(spark):
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(URLS)], "page_id int, url string, host string")
    none = spark.createDataFrame([], "url string, good boolean")
    got = {r.page_id: r for r in url_reputation.judge_urls(pages, none, rules=RULES).collect()}
    assert len(got) == len(URLS)
    for i, url in enumerate(URLS):
        host, path, rule = _plain(url)
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule)
        assert got[i].verdict == (RULES[rule] if rule else "allow")
    assert url_reputation.judge_urls(pages.limit(0), none).count() == 0


def test_hosts_borrow_from_their_domain_and_suffix(spark):
    # Invented outcomes: farm.bad serves bad pages from many hosts, good.fine good ones.
    outcomes = [(f"http://h{i}.farm.bad/", False) for i in range(30) for _ in range(20)]
    outcomes += [(f"http://h{i}.good.fine/", i % 10 > 0 or j > 1) for i in range(30) for j in range(20)]
    outcomes += [("http://h3.good.fine/", None), (None, True), ("http://once.good.fine/", False)]
    pages = spark.createDataFrame([(u,) for u in ("http://new.farm.bad/x", "http://h1.farm.bad/", "http://once.good.fine/",
                                                  "http://new.good.fine/", "http://unseen.other/", None)], "url string")
    got = {r.url: r for r in url_reputation.judge_urls(pages, spark.createDataFrame(outcomes, "url string, good boolean")).collect()}
    assert got["http://new.farm.bad/x"].verdict == got["http://h1.farm.bad/"].verdict == "block"
    assert all(got[u].verdict == "allow" for u in ("http://once.good.fine/", "http://new.good.fine/", "http://unseen.other/", None))
    assert got["http://once.good.fine/"].good_share < got["http://new.good.fine/"].good_share


def _plain_codes(x, parts, entries, rounds):
    x = np.array(x, dtype=np.int64).reshape(len(x), parts, -1)
    books = x[:entries].copy()
    near = lambda: ((x[:, None] - books[None]) ** 2).sum(3).argmin(1)
    for _ in range(rounds):
        code = near()
        for p in range(parts):
            for j in range(len(books)):
                held = x[code[:, p] == j, p]
                if len(held):
                    books[j, p] = held.sum(0) // len(held)
    code = near()
    error = ((x - books[code, np.arange(parts)]) ** 2).sum((1, 2))
    return code, error, books.transpose(1, 0, 2)


@pytest.mark.parametrize("n, entries, spread", [(900, 16, 4000), (300, 16, 3), (5, 16, 50), (1, 4, 9), (400, 3, 60)])
def test_codes_equal_plain_rounds(spark, n, entries, spread):
    x = np.random.default_rng(n).integers(-spread, spread, (n, 16))
    x[n // 2:n // 2 + n // 3] = x[0]
    rows = [(i, v.tolist(), 7, i % 3) for i, v in enumerate(x)] + [(n, None, 7, 0), (n + 1, [1, None] * 8, 7, 0)]
    df = spark.createDataFrame(rows, "id int, v array<int>, code int, label int").repartition(5)
    got, books = vector_codes.encode(df, "v", ["id"], parts=4, entries=entries, rounds=5)
    code, error, expected = _plain_codes(x, 4, entries, 5)
    assert {r.id: (r.code, r.error) for r in got.collect()} == {i: (code[i].tolist(), error[i]) for i in range(n)}
    assert (books == expected).all()


def test_codes_of_no_rows_and_of_unfit_vectors(spark):
    none = spark.createDataFrame([(1, None)], "id int, v array<int>")
    got, books = vector_codes.encode(none, "v", ["id"])
    assert got.count() == 0 and books.shape[1] == 0
    uneven = spark.createDataFrame([(1, [1] * 8), (2, [1] * 16)], "id int, v array<int>")
    with pytest.raises(Exception, match="vectors must have 8 components"):
        vector_codes.encode(uneven, "v", ["id"])
