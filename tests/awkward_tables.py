"""Small versions of the standard tables that cover many edge cases.

All pages, URLs and company numbers are synthetic, and the markup, texts and codes are
deliberately malformed.
"""

import random
from datetime import UTC, datetime, timedelta
from itertools import cycle
from pathlib import Path

from tests.support import write_rows

NOON = datetime(2024, 3, 4, 12, tzinfo=UTC)
MAX_LONG = 2**63 - 1

DUTCH = "wij bakken elke ochtend vers brood voor onze klanten uit de buurt"
FRENCH = "nous préparons chaque matin du pain frais pour les clients du quartier"

TEXTS = [
    None,
    "",
    " \t\u00a0\u3000\x1f",
    "brood",
    "İİİ",
    "De kat",
    "a_b a b a_b",
    "aa b c d ee\u2028x\u0085ff\tz",
    "B2B e-mail «€5» ٢٠ m² ½ Ĳs STRAẞE ΟΔΟΣ ΣΟΦΟΣ.",
    "cafe\u0301 🙂🚚 𝐙𝐤𝐨en \ufffd\uff2b zero\u200bwidth nul\x00teken",
    "cookie wij cookie cookie bakken privacy privacy privacy\ncookie var NaN nan cookie",
    "x cookie privacy cookie y alle rechten z a.b aXb  dubbel",
    "Mogelijkheden heden vrijheid eerlijk leesbaar woningen ingen dingen lopend zee ones",
    "De Bakker en het brood, Broden broden; ramen",
    " ".join(["woord"] * 19),
    " ".join(["woord"] * 20),
    "x" * 3000,
]

CODES = [
    None,
    "",
    "4",
    "47",
    "471",
    "1110",
    "1XXX",
    "XXXX",
    "XXXXX",
    "4XXXX",
    "47.110",
    " 4711",
]
CODES += ["n/a", "47110.0", "٤٧١١", "111\n", "𝐙7110", "\uff2b7110"]

PAGES = [
    None,
    "",
    "geen opmaak &amp; toch tekst",
    "<h1>Kop</h1><li>een</li><p>twee <span>drie</span></p><h>vier</h><td></td>",
    "<div><p>aa<p>bb</p></div>na",
    "<P Title='a > b'>hoofd</b>letters<br>en<br/>regels</br></P ><span/>los<p title=a/>open",
    '<p>voor<script>if (a<b) x = "</p><p>nee";</script>na<STYLE>p>a{}</style ><!-- <p>nee --></p>',
    "<!DOCTYPE html><?xml x?><title> titel </title><p>1 < 2 <3 &lt;p&gt; &amp;lt; &#235;&copy &zz;",
    "<ul><li>een<li>twee<ul><li>drie</ul>vier</ul><p>&nbsp;\x1f</p><span>afge",
    "<p>123 456</p>",
    "<link rel=alternate hreflang=NL href=/a><LINK REL=alternate HREFLANG=nl\n HREF=/b?x=1&amp;y>",
    "<link rel='alternate' hreflang='nl'><link rel='alternate' hreflang='nl' href='/later'>",
    "<!-- <link rel=alternate hreflang=nl href=/a> --><link hreflang=nl-BE rel=alternate href=/b>",
    '<link data-href="/a" href="/b>c" hreflang="nl" rel="home\talternate"/>',
]

_KEYWORDS_BY_CODE = {
    "01110": "graan tarwe oogst akker",
    "01120": "rijst water oogst akker",
    "02100": "bos hout bomen kappen",
    "47110": "winkel kassa voeding schap",
    "47190": "winkel kassa warenhuis roltrap",
    "4XXXX": "handel divers overig allerlei",
    "62010": "software code server netwerk",
}


def _page_with_dutch_link(href: str) -> str:
    return f'<link rel="alternate" hreflang="nl" href="{href}"><p>{FRENCH}</p>'


def _fetches() -> list[tuple]:
    dutch_page = f"<p>{DUTCH} winkel kassa</p><li>{DUTCH}</li>"
    responses = [
        ("http://thuis.example/", 0, 200, dutch_page),
        ("https://Hoofd.example:8080/", 0, 304, f"<p>{DUTCH}</p>"),
        ("http://vervallen.example/", 0, 200, dutch_page),
        ("http://vervallen.example/", 90, 500, "<p>fout</p>"),
        ("http://gelijk.example/", 5, 404, "<p>weg</p>"),
        ("http://gelijk.example/", 5, 200, dutch_page),
        ("http://laat.example/", 70, 200, dutch_page),
        ("http://laat.example/", -40_000_000, None, "<p>oud</p>"),
        ("http://leeg.example/", 0, 200, None),
        ("http://cijfers.example/", 0, 200, "<p>1 2 3</p>"),
        (
            "http://frans.example/",
            0,
            200,
            _page_with_dutch_link("http://frans.example/nl"),
        ),
        ("http://frans.example/nl", 1, 200, f"<p>{FRENCH}</p><p>{FRENCH} graan</p>"),
        (
            "http://dood.example/",
            0,
            200,
            _page_with_dutch_link("http://vervallen.example/"),
        ),
        ("http://relatief.example/", 0, 200, _page_with_dutch_link("/nl")),
        ("http://zonder.example/", 0, 200, _page_with_dutch_link("")),
        ("", 0, 200, dutch_page),
        *((f"http://p{n}.example/", 30 * n, 200, page) for n, page in enumerate(PAGES)),
    ]
    rows = [
        (3 * n, url, NOON + timedelta(minutes=minutes), status, html)
        for n, (url, minutes, status, html) in enumerate(responses)
    ]
    return rows + rows[:4] + rows[:1] * 12


def _company_urls() -> list[tuple]:
    urls = [url + "pad?q#f" for url in dict.fromkeys(row[1] for row in _fetches())]
    urls += ["http://thuis.example"] * 15
    urls += [
        None,
        "",
        " ",
        "www.kaal.example",
        "HTTPS://Hoofd.example:8080/a b",
        "x+y://?",
        "url",
    ]
    urls += [" http://thuis.example/ ", 'http://a.example/"x",\\"y\\']
    urls += ["http://b.example/\r\n\r#é\n"]
    lines = [(7 * n - 50, n % 31, url) for n, url in enumerate(urls)]
    return [
        *lines,
        (MAX_LONG, MAX_LONG, "http://thuis.example/" + "x" * 5000),
        (-MAX_LONG, MAX_LONG - 1, None),
    ]


def _corpus() -> list[tuple]:
    rng = random.Random(1)
    rows = [
        (n, text, code)
        for n, (text, code) in enumerate(zip(TEXTS, cycle(_KEYWORDS_BY_CODE)), 200)
    ]

    def generate_text(keywords: str) -> str:
        return " ".join(
            rng.choices(keywords.split(), k=12) + rng.choices(DUTCH.split(), k=14)
        )

    rows += [(n, generate_text("divers"), code) for n, code in enumerate(CODES, 300)]
    for n in range(400, 490):
        code = rng.choice([*_KEYWORDS_BY_CODE, "47110", "47110"])
        rows.append(
            (n, generate_text(_KEYWORDS_BY_CODE[code]), code if n % 9 else None)
        )
    duplicate_groups = [
        [10, 11, 12],
        [21, 23, 22],
        range(59, 29, -1),
        range(107, 98, -1),
        [60],
        [70, 70],
    ]
    for entity_ids in duplicate_groups:
        shared_text = generate_text("geparkeerd domein")
        rows += [(entity_id, shared_text, "62010") for entity_id in entity_ids]
    rows += [(12, None, "47110"), (61, None, None)]
    rows += [(31, generate_text("eigen"), "01110"), (71, "", "")]
    return [
        (5 * n - 9, entity_id, n // 70 * 3 - 1, text, code)
        for n, (entity_id, text, code) in enumerate(rows)
    ]


def _predictions() -> list[tuple]:
    rng = random.Random(2)
    codes = [*CODES, *_KEYWORDS_BY_CODE, *_KEYWORDS_BY_CODE]
    predictions = [(rng.choice([1, 2]), *rng.choices(codes, k=2)) for _ in range(150)]
    predictions += [
        (run, code, code) for run in (1, 5, 6) for code in _KEYWORDS_BY_CODE
    ]
    predictions += [(3, code, "47110") for code in _KEYWORDS_BY_CODE] + [
        (4, "47110", "1110"),
        (9, None, "47110"),
    ]
    rows = [
        (run, "test", code, predicted, None) for run, code, predicted in predictions
    ]
    nan = float("nan")
    score_lists = [
        [],
        [None],
        [None, -1.0],
        [2.0, 2.0],
        [9.0, nan, nan],
        [0, 0, 0, 0, 1],
        [-0.0, 0.0],
    ]
    for split in ("test", "validation"):
        rows += [
            (7, split, rng.choice(["1110", "47110", None]), None, s)
            for s in score_lists * 2
        ]
    rows.append((7, "test", "62010", "62010", [1.0]))
    return [(n, run, n % 20, *rest) for n, (run, *rest) in enumerate(rows)]


def _cascade_model() -> list[tuple]:
    idfs = {
        "winkel": 2.0,
        "graan": 3.0,
        "kassa": 1.5,
        "software": 2.5,
        "brood": 0.0,
        "rijst": -1.0,
    }
    intercepts = {
        "": {"4": 0.0, "0": 0.0, "6": -0.1},
        "0": {"1": 0.5, "2": 0.5},
        "4": {"7": 0.0, "": 0.4},
        "01": {"110": 0.0, "120": 0.0},
        "99": {"999": 1e-300},
    }
    coefficients = [
        ("", "4", "winkel", 2.0),
        ("", "6", "software", 2.0),
        ("", "6", "zonder_idf", 9.0),
        ("", "9", "winkel", 9.0),
        ("4", "7", "kassa", 0.7),
        ("0", "1", "graan", 0.3),
        ("0", "2", "graan", 0.3),
        ("01", "120", "rijst", -1.0),
    ]
    return [
        *(("idf", "", "", term, weight) for term, weight in idfs.items()),
        *(
            ("intercept", n, t, "", w)
            for n in intercepts
            for t, w in intercepts[n].items()
        ),
        *(("coef", *coefficient) for coefficient in coefficients),
    ]


def _word_vectors() -> list[tuple]:
    rng = random.Random(3)
    vocabulary = sorted({*" ".join(_KEYWORDS_BY_CODE.values()).split(), "De", "brood,"})
    rows = [
        (word, [rng.gauss(0, len(word)) for _ in range(300)]) for word in vocabulary
    ]
    invalid_vectors = [
        [0.0] * 300,
        [1.0] * 299,
        [float("nan")] * 300,
        [None] + [1.0] * 299,
        [],
    ]
    return rows + list(zip(DUTCH.split(), invalid_vectors))


def write(folder: Path) -> str:
    """Write all standard tables to ``folder`` and return its path."""
    term_lists = {
        "stop": ["de", "het", "en", "de", "Brood", ",", "οδος"],
        "cookie": ["cookie", "privacy", "privacy", "a.b", ""],
        "copyright": ["alle rechten"],
        "script": ["var", "NaN"],
        "label": ["1110", "47110", "1XXX"],
    }
    long_pages = [
        f"<p>{DUTCH} cookie {keywords}</p><li>De {DUTCH}</li>"
        for keywords in _KEYWORDS_BY_CODE.values()
    ]
    pages = [
        *PAGES,
        *long_pages,
        *long_pages[:1] * 11,
        long_pages[1].upper(),
        None,
        None,
    ]
    samples = [
        ("nl", DUTCH),
        ("nl", DUTCH),
        ("fr", FRENCH),
        ("wa", FRENCH),
        ("xx", "12"),
    ]
    samples += [(None, FRENCH), ("en", None), ("de", "donaudampfschiff" * 10 + " İ")]
    company_codes = [(n, "47110", NOON) for n in range(14, 30)]
    company_codes += [
        (1, "62010", NOON),
        (1, "47110", NOON),
        (1, "01110", None),
        (2, None, NOON),
    ]
    company_codes += [
        (3, "", None),
        (4, "1110", NOON - timedelta(days=30_000)),
        (4, "0", None),
    ] * 2
    id_lists = [(n, "bad") for n in (11, 11, 60, 61, 16, 999, None)]
    id_lists += [(n, "preferred") for n in (10, 11, 22, 23, None)] + [(400, "other")]
    tables = {
        "company_urls": _company_urls(),
        "fetches": _fetches(),
        "harvest": [
            (2 * n, n % 29 if n > 8 else n % 5, n // 15, p) for n, p in enumerate(pages)
        ],
        "company_codes": company_codes,
        "corpus": _corpus(),
        "id_lists": id_lists,
        "predictions": _predictions(),
        "language_samples": [(n, *sample) for n, sample in enumerate(samples)],
        "term_lists": [
            (k, *entry) for k in term_lists for entry in enumerate(term_lists[k])
        ],
        "lexicon": [
            ("broden", "brood"),
            ("ramen", "ramen"),
            ("ramen", "raam"),
            ("brood", ""),
        ]
        * 2,
        "word_vectors": _word_vectors(),
        "cascade_model": _cascade_model(),
    }
    for name, rows in tables.items():
        write_rows(folder, name, rows)
    return str(folder)
