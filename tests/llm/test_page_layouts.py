"""Articles come out whole whatever the layout around them is called; made-up pages."""

import random

import pytest

from cadence.llm.html_text import extract_text, main_text

LAYOUTS = [
    "<body>{menu}<article>{article}</article>{foot}",
    '<body class="no-sidebar"><div class="layout has-sidebar">{menu}<article>{article}</article>{side}</div>{foot}',
    '<body><form id="page" action="/">{menu}<input name="q"><label>Find</label><main>{article}</main>{side}</form>{foot}',
    '<body>{menu}<div class="with-banner"><main><article>{article}</article>{side}</main></div>{foot}',
]
SURROUNDINGS = {
    "menu": '<nav><ul><li><a href="/">Home</a><li><a href="/n">News</a></ul></nav><div class="search-box">Find it</div>',
    "side": '<div class="related-posts"><p>Read this too</p></div><section id="comments"><article><p>A reader says so</p></article></section>',
    "foot": '<div class="social-links">Share it</div><footer>All rights</footer>',
}


@pytest.mark.parametrize("layout", range(len(LAYOUTS)))
def test_generated_pages_give_their_articles(spark, layout):
    rng, rows, want = random.Random(layout), [], {}
    for i in range(40):
        parts = [f"Title {i}"] + [" ".join(rng.choices("some more words of an article & its end".split(), k=rng.randint(1, 30))) for _ in range(rng.randint(1, 9))]
        section = f'<section class="social-history"><h2>Social history</h2><p>In {1800 + i}</p></section>'
        body = f"<h1>{parts[0]}</h1>" + "".join(f"<p>{p.replace('&', '&amp;')}</p>\n" for p in parts[1:]) + section
        rows.append((i, f"http://host{layout}.example/{i}", LAYOUTS[layout].format(article=body, **SURROUNDINGS)))
        want[i] = "\n".join([*parts, "Social history", f"In {1800 + i}"])
    found = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == want


def test_a_real_form_stays_out():
    assert main_text("<main><p>Text</p><form><p>Your name</p><div>Send</div></form></main>", "") == "Text"
