"""Extraction of generated pages against an independent reading of them.

The pages are made up for the test: random text with entities, ';', tabs,
newlines, no-break spaces and markers in the regular page layout, with
sections randomly left out. The expected values are computed from the parts
the generator used, not by parsing.
"""

from __future__ import annotations

import datetime
import html
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from patent_tables.operators import pages as P

# Words as a page shows them, and as they are stored on one line.
WORDS = {
    "lid": "lid", "hinge": "hinge", "a&b": "a&b", "x<y": "x<y", "naïve": "naïve", "Größe": "Größe", "nb\xa0sp": "nb\xa0sp",
    'q"uote': 'q"uote', "semi;colon": "semi colon", "tab\there": "tab here", "line\nbreak": "line break",
}
# Marks behind a cited number: as stored, and who made the citation.
MARKS = {"": ("", ""), " *": ("*", "examiner"), " †": ("†", "third_party"), " ‡": ("‡", "family_to_family"), " †*": ("†*", "examiner")}


class Shown(str):
    """Page text that knows its stored form."""

    stored: str


def _t(rng, n=4):
    words = [rng.choice(list(WORDS)) for _ in range(rng.randint(1, n))]
    text = Shown(" ".join(words))
    text.stored = " ".join(WORDS[w] for w in words)
    return text


def _e(s):
    return html.escape(s, quote=False)


def make_page(seed: int):
    rng = random.Random(seed)
    key = f"US{4000000 + seed}"
    title = _t(rng)
    abstract = _t(rng, 8) if rng.random() < 0.8 else None
    status = rng.choice(["Active", "Expired - Lifetime", "Ceased"]) if rng.random() < 0.8 else None
    claims = [_t(rng, 6) for _ in range(rng.randint(1, 4))]
    paras = [_t(rng, 6) for _ in range(rng.randint(1, 3))]
    back = [(f"US{rng.randint(10**6, 10**7)}", rng.choice(list(MARKS)), f"19{rng.randint(10, 99)}-0{rng.randint(1, 9)}-1{rng.randint(0, 9)}", _t(rng, 2), _t(rng, 3))
            for _ in range(rng.randint(0, 4))] if rng.random() < 0.8 else None
    npl = [_t(rng, 5) for _ in range(rng.randint(0, 3))] if rng.random() < 0.7 else None
    parts = [f"<html><head><title>{key} - x</title></head><body>", f'<h1 id="title">  {_e(title)} </h1>']
    parts.append(f'<a href="#patentCitations">Patent citations ({len(back or [])})</a>')
    if abstract is not None:
        parts.append(f'<div class="abstract style-scope patent-text">{_e(abstract)}</div>')
    if status is not None:
        parts.append('<div class="legal-status style-scope application-timeline">Status</div>')
        parts.append(f'<span class="title-text style-scope application-timeline"> {_e(status)}</span>')
    parts.append('<patent-text name="description">' + "".join(f"<p>{_e(p)}</p>" for p in paras) + "</patent-text>")
    parts.append(f'<section id="claims"><h3>Claims ({len(claims)})</h3><patent-text name="claims">')
    parts.append("".join(f'<div class="claim">{_e(c)}</div>' for c in claims) + "</patent-text></section>")
    if back is not None:
        parts.append('<h3 id="patentCitations">Patent Citations</h3><div class="responsive-table">')
        parts.append('<div class="tr"><span class="th">Publication number</span></div>')
        for num, mark, date, who, what in back:
            cells = [num + mark, "x", date, who, what]
            parts.append('<div class="tr">' + "".join(f'<span class="td">{_e(c)}</span>' for c in cells) + "</div>")
        parts.append("</div>")
    if npl is not None:
        parts.append('<h3 id="nplCitations">Non-Patent Citations</h3><div class="responsive-table"><div class="tr">Title</div>')
        parts.append("".join(f'<div class="tr">{_e(t)} *</div>' for t in npl) + "</div>")
    parts.append('<div class="footer"></div></body></html>')
    return key, "\n".join(parts), dict(title=title, abstract=abstract, status=status, claims=claims, paras=paras, back=back, npl=npl)


@settings(max_examples=6, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=10**6), min_size=3, max_size=12, unique=True))
def test_generated_pages(spark, seeds):
    made = [make_page(s) for s in seeds]
    t0 = datetime.datetime(2025, 6, 1, tzinfo=datetime.timezone.utc)
    caps = spark.createDataFrame(
        [(i + 1, key, 1, t0, page, None) for i, (key, page, _) in enumerate(made)],
        "capture_id BIGINT, publication_number STRING, attempt INT, fetched_at TIMESTAMP, html STRING, error STRING",
    )
    located = P.with_outcome(P.locate_pages(caps))
    pages = P.chosen_pages(located, P.resolve_attempts(located), "ok")
    fields = {r["publication_number"]: r for r in P.patent_fields(pages).collect()}
    back = P.backward_citations(pages).collect()
    lit = P.literature_citations(pages).collect()
    holders = {(r["publication_number"], r["table_name"]) for r in P.citation_placeholders(pages).collect()}
    assert set(fields) == {k for k, _, _ in made}
    for key, _, parts in made:
        f = fields[key]
        assert f["patent_title"] == parts["title"]
        assert f["abstract"] == ("" if parts["abstract"] is None else parts["abstract"].stored)
        assert f["status"] == ("" if parts["status"] is None else parts["status"])
        assert f["claims"] == "".join(c.stored for c in parts["claims"])
        assert f["description"] == "".join(p.stored for p in parts["paras"])
        assert f["total_number_of_claims"] == len(parts["claims"])
        assert f["total_patent_citations"] == len(parts["back"] or [])
        rows = sorted((r["ordinal"], r["patent_citation"], r["publication_date"], r["assignee"], r["title"], r["cited_by"]) for r in back if r["publication_number"] == key)
        want = [
            (i, num + MARKS[mark][0], date, who, what, MARKS[mark][1])
            for i, (num, mark, date, who, what) in enumerate(parts["back"] or [])
        ]
        assert rows == want
        assert ((key, "patent_citations") in holders) == (parts["back"] is None)
        assert ((key, "non_patent_citations") in holders) == (parts["npl"] is None)
        assert (key, "data_cited_by") in holders
        got_lit = [r["title"] for r in sorted(lit, key=lambda r: r["ordinal"]) if r["publication_number"] == key]
        assert got_lit == (parts["npl"] or [])
