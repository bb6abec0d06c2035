"""Unit tests for column functions. All markup and URLs are synthetic."""

import random
from functools import partial

import pytest

from sectorsift.functions import codes, markup, text
from sectorsift.functions.ngrams import gram_count, gram_text
from sectorsift.functions.urls import origin
from sectorsift.sources.dutch_terms import COOKIE_TERMS, SCRIPT_TERMS
from sectorsift.sources.term_lists import TermLists
from tests import brute_force
from tests.support import apply_column_function


def remove_dutch_boilerplate(value):
    return text.remove_terms(value, COOKIE_TERMS + SCRIPT_TERMS)


def remove_dutch_stopwords(value):
    return text.remove_stopwords(value, TermLists.dutch().stop)


EXAMPLES = {
    origin: {
        "HTTPS://Shop.example:8080/a b?x#y": "https://Shop.example:8080/",
        "ftp://ik@a.example?x": "ftp://ik@a.example/",
        "www.example.com/x": None,
        "x\nhttp://a.example": None,
    },
    markup.alternate_link: {
        '<link href="/nl" hreflang="nl" rel="alternate">': "/nl",
        '<link rel="alternate" hreflang="nl-BE" href="/be">': None,
        "<link rel=alternate hreflang=nl href>": "",
        "<link rel=alternate hreflang=nl href='?l=nl&region=be&amp;&#65;&copy=1&reg'>": (
            "?l=nl&region=be&A&copy=1®"
        ),
        "</link rel=alternate hreflang=nl href=a><links rel=alternate hreflang=nl href=b>": None,
        "<a title='<link rel=alternate hreflang=nl href=a>'>": None,
        "<LINK title='href=a' REL='x alternate' HREFLANG = nl href=b>": "b",
    },
    markup.tag_text: {
        "<h1>Kop</h1><li>een</li><p>twee <span>drie</span></p>": "twee drie een drie",
        "<div><p>een<p>twee</p></div>": "eentwee twee",
        "<p>tot<script>nooit gesloten</p>": "tot",
        "<p>tot<!-- nooit gesloten": "tot",
        '<p>brood<a title="x > geheim': "brood",
        "<p>a</p><!--><p>b</p><!---><p>c": "a b c",
        f"<p>&#{'9' * 5000};&#{'0' * 5000}65;": "\ufffdA",
    },
    markup.page_text: {
        "<p>als a<b dan c": "als a<b dan c",
        '<p title="open>toch</p>tekst': "",
        '<p>brood<a title="x > geheim': "brood",
        "<p>a</p><!--><p>b</p><!---><p>c": "a b c",
        f"<p>&#{'9' * 5000};&#{'0' * 5000}65;": "\ufffdA",
        "&nbsp;<p>\x1f&amp;lt;\u3000": "&lt;",
        "<script/>na": "na",
    },
    text.remove_digits: {"b2b 2024": "bb "},
    text.remove_punctuation: {"«e-mail» €5 [a\\b^]": "email» 5 ab"},
    remove_dutch_boilerplate: {
        "cookie wij cookie bakken cookie": "cookie wij bakken cookie",
        "wij cookie cookie bakken": "wij cookie bakken",
        "wij privacy privacy bakken": "wij bakken",
        "wij\ncookie bakken": "wij\ncookie bakken",
        "aa var NaN nan bb": "aa nan bb",
    },
    text.remove_noise: {
        "aa b c d ee": "aa c ee",
        "  wij \n bakken ": " wij bakken ",
        "aa à bb": "aa à bb",
    },
    remove_dutch_stopwords: {"De Bakker en het brood": "Bakker brood", "de": ""},
    text.stem: {"Mogelijkheden, heden woningen dingen": "mogelijkheid , hed won ding"},
    text.word_count: {"": 0, " \u3000": 0, "a\x1fb - c": 4},
    gram_text: {
        "brood": "",
        "De kat": "_ka _kat de_ de_k de_ka de_kat e_k e_ka e_kat kat",
    },
    gram_count: {"": 0, "a\tb abc": 2},
    codes.repair: {"1110": "01110", "47110": "47110", "111": "111", "1XXX": "01XXX"},
    codes.repair_digits: {"1110": "01110", "1XXX": "1XXX", "111\n": "111\n"},
}


@pytest.mark.parametrize("function", EXAMPLES)
def test_examples_and_null(spark, function):
    examples = EXAMPLES[function] | {None: None}
    assert apply_column_function(spark, function, list(examples)) == list(
        examples.values()
    )


def _random_strings(fragments: list[str], count: int, fragment_limit: int) -> list[str]:
    rng = random.Random(0)
    return [
        "".join(rng.choices(fragments, k=rng.randrange(fragment_limit)))
        for _ in range(count)
    ]


@pytest.mark.parametrize("sizes", [(3, 6), (1, 1), (2, 9)])
def test_ngrams_match_sorted_distinct_substrings(spark, sizes):
    texts = _random_strings(list("ab _\tİ🙂Ｋ\x00"), 200, 30)
    texts += _random_strings([chr(0x4E00 + n) for n in range(400)], 3, 3000)
    expected = [
        " ".join(
            ngram.replace(" ", "_")
            for ngram in sorted(brute_force.grams(value, *sizes))
        )
        for value in texts
    ]
    assert (
        apply_column_function(spark, lambda value: gram_text(value, *sizes), texts)
        == expected
    )


def test_skipping_absent_terms_preserves_results(spark):
    terms = ["a", "b c", "b", "a", "", " c"]
    expected = texts = _random_strings(["a ", "b ", "c ", "d ", " ", "a\n"], 500, 14)
    for term in terms:
        expected = [" ".join(value.split(f" {term} ")) for value in expected]
    assert (
        apply_column_function(spark, partial(text.remove_terms, unwanted=terms), texts)
        == expected
    )


def test_malformed_html_extraction_matches_standard_parser(spark):
    fragments = (
        "<p> </p> <LI> </li> <span> </span> <div> </div> <br> <td/> </td>".split()
    )
    fragments += ["<!--<p>-->", "&amp;"]
    fragments += ["een ", " twee", " < ", "<a title='>'>", "</a>", "<style><p></style>"]
    pages = _random_strings(fragments, 500, 25)
    parsed = list(map(brute_force.Page, pages))
    assert apply_column_function(spark, markup.tag_text, pages) == [
        page.content for page in parsed
    ]
    assert apply_column_function(spark, markup.page_text, pages) == [
        page.text for page in parsed
    ]


def test_long_degenerate_inputs_are_processed_without_truncation(spark):
    """Use inputs long enough that any quadratic-time step would not finish."""
    n = 300_000
    assert apply_column_function(spark, text.remove_noise, [" " * n + "ab"]) == [" ab"]
    pages = [
        "<a " * n,
        "<b>" * n + "</i>" * n + "x",
        "<script " * n + "/>x",
        '<a x="' * n + ">",
    ]
    assert apply_column_function(spark, markup.page_text, pages) == [
        pages[0].strip(),
        "x",
        "x",
        "",
    ]
