"""Pages, urls and vectors against small known answers and brute force."""

import time

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from arenalytics.llm.hash_forest import nearest_neighbours, search_shard
from arenalytics.llm.main_text import extract_main_text, main_text
from arenalytics.llm.url_filter import Rule, build_cascade, in_cascade, judge_urls

ARTICLE = "<h1>Title</h1><p>First  <b>bold</b> part &amp; more<br>text.<p>Second part, which is a good deal longer."
WANT = "Title\n\nFirst bold part & more text.\n\nSecond part, which is a good deal longer."


def test_article_without_what_surrounds_it():
    page = ("<html><head><title>T</title><style>p{}</style></head><body><nav><a href='/'>Home</a></nav><div class=\"ad box\">Buy now</div>"
            f"<article>{ARTICLE}<div id='comments'><p>I like it</p></div></article><footer>&copy; us</footer><script>var t='</p>'</script></body>")
    assert main_text(page) == WANT


def test_densest_part_is_the_article_where_no_tag_says_so():
    paragraphs = "".join(f"<p>{'A sentence of the story goes on and on. ' * 5}{i}</p>" for i in range(5))
    links = "".join(f"<li><a href='/{i}'>Topic {i}</a></li>" for i in range(20))
    text = main_text(f"<body><div><ul>{links}</ul></div><div><div>{paragraphs}</div></div></body>")
    assert text.count("\n\n") == 4 and "Topic" not in text


def story(name, paragraphs, sentences):
    return [f"{name} {i}. " + " ".join(["A sentence of the story goes on and on."] * sentences) for i in range(paragraphs)]


def test_teasers_marked_as_articles_are_not_the_article():
    want = story("Part", 6, 5)
    teasers = "".join(f"<article><h3><a href='/{i}'>Another story {i}</a></h3><p>What it is about.</p></article>" for i in range(8))
    text = "".join(f"<p>{p}</p>" for p in want)
    for page in (f"<div><div>{text}</div></div><div>{teasers}</div>", f"<main><div>{teasers}</div><div>{text}</div></main>"):
        assert main_text(page) == "\n\n".join(want)


def test_all_parts_of_a_split_article():
    parts = [story("One", 3, 8), story("Two", 9, 4), story("Three", 2, 5)]
    page = "".join("<article>" + "".join(f"<p>{p}</p>" for p in part) + "</article>" for part in parts)
    links = "".join(f"<li><a href='/{i}'>Topic {i}</a></li>" for i in range(20))
    assert main_text(f"<ul>{links}</ul><div>{page}</div>") == "\n\n".join(sum(parts, []))


def test_text_beside_blocks_counts():
    want = story("Loose", 4, 5)
    page = f"<div>{want[0]}<p>{want[1]}</p>{want[2]}<div><p>{want[3]}</p></div></div>"
    assert main_text(page) == "\n\n".join(want)


def test_odd_pages(spark):
    pages = spark.createDataFrame([(1, "u", None, 3), (2, None, "", 4), (3, "u", "<p>cut &am", 5), (4, "u", "<<>", 6)],
                                  "page_id long, url string, html string, n_chars long")
    got = {r.page_id: (r.text, r.n_chars) for r in extract_main_text(pages).collect()}
    assert got[1] == got[2] == ("", 0) and got[3] == ("cut &am", 7) and len(got) == 4


def test_cascade_is_exact_for_every_key():
    keys = np.random.default_rng(3).integers(0, 2 ** 63, (20_000, 2)).astype(np.uint64)
    for listed in (0, 1, 500, 19_999, 20_000):
        answers = in_cascade(keys, build_cascade(keys[:listed], keys[listed:]))
        assert answers[:listed].all() and not answers[listed:].any()


def test_longest_rule_decides(spark):
    rules = [Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("block", "com", "/de/")]
    urls = ["https://A.example.ORG/es/1?x", "http://example.org/en", "http://notexample.com/de/", "http://x.com/fr#/de/",
            "http://com/de/1", "no url", None, "http://example.org", "a://b://c.com/de/"]
    pages = spark.createDataFrame([(i, u, "v") for i, u in enumerate(urls)], "page_id long, url string, verdict string")
    got = [tuple(r)[1:] for r in judge_urls(pages, rules).orderBy("page_id").collect()]
    assert got == [("a.example.org", "/es/1", "example.org/es/", "block"), ("example.org", "/en", "org/", "allow"),
                   ("notexample.com", "/de/", "com/de/", "block"), ("x.com", "/fr", None, "allow"), ("com", "/de/1", "com/de/", "block"),
                   ("", "", None, "allow"), ("", "", None, "allow"), ("example.org", "", None, "allow"), ("b:", "//c.com/de/", None, "allow")]
    assert judge_urls(pages.limit(0), rules).count() == 0


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(5)
    matrix = rng.normal(size=(3000, 16))
    matrix[50:60] = matrix[0]
    rows = [(i, v.tolist()) for i, v in enumerate(matrix)] + [(5000, None), (5050, [0.0] * 16), (5100, [float("nan")] * 16), (5150, [1.0, 2.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest_neighbours(vectors, F.col("vec_id") % 50 == 0).toPandas()
    unit = matrix / np.linalg.norm(matrix, axis=1)[:, None]
    hits = 0
    for query, found in got.groupby("query_id"):
        cosine = unit @ unit[query]
        cosine[query] = -2
        hits += len(set(np.argsort(-cosine)[:5]) & set(found["vec_id"]))
    assert sorted(got["query_id"].unique()) == list(range(0, 3000, 50)) and hits >= 0.9 * 5 * 60
    assert got[got["query_id"] == 0].sort_values("rank")["vec_id"].tolist() == [50, 51, 52, 53, 54]
    assert nearest_neighbours(vectors.limit(0), F.lit(True)).count() == 0


def test_search_of_a_full_shard_is_quick():
    matrix = np.random.default_rng(6).normal(size=(10_000, 32))
    shard = pd.DataFrame({"vec_id": range(10_000), "vector": list(matrix)})
    start = time.thread_time()
    found = search_shard(shard.iloc[:300], shard, 5)
    assert time.thread_time() - start < 2.5
    unit = matrix / np.linalg.norm(matrix, axis=1)[:, None]
    assert len(found) == 1500 and np.allclose(found["score"], (unit[found["query_id"]] * unit[found["vec_id"]]).sum(axis=1))
