"""Naive reference implementations for verifying Spark logic that cannot be expressed in SQL."""

import math
import re
import string
from collections import Counter, defaultdict
from functools import cache
from html.parser import HTMLParser

import regex

from tests.support import read_rows

_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)


class Page(HTMLParser):
    """An HTML page parsed with the standard library parser."""

    def __init__(self, html: str):
        super().__init__()
        self._pieces = [""]
        self._elements = []
        self._open = []
        self._links = []
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        self._pieces.append("")
        self._elements.append((tag, []))
        if tag == "link":
            self._links.append({name: value or "" for name, value in attrs})
        if tag not in _VOID_TAGS:
            self._open.append(self._elements[-1])

    def handle_endtag(self, tag):
        self._pieces.append("")
        if any(name == tag for name, _ in self._open):
            while self._open.pop()[0] != tag:
                pass

    def handle_comment(self, data):
        self._pieces.append("")

    handle_decl = handle_pi = handle_comment

    def handle_data(self, data):
        if not self._open or self._open[-1][0] not in ("script", "style"):
            self._pieces[-1] += data
            for _, texts in self._open:
                texts.append(data)

    @property
    def text(self) -> str:
        return " ".join(
            fragment.strip() for fragment in self._pieces if fragment.strip()
        )

    @property
    def content(self) -> str:
        tags = ("p", "h", "li", "span", "td")
        return " ".join(
            "".join(t) for tag in tags for name, t in self._elements if name == tag
        )

    @property
    def dutch_link(self) -> str | None:
        for link in self._links:
            if (
                "alternate" in link.get("rel", "").split()
                and link.get("hreflang") == "nl"
            ):
                return link.get("href")
        return None


def normalise(text: str) -> str:
    excluded_chars = string.punctuation + "©°”“‘’€¬±¹£«®"
    return "".join(
        c for c in text.lower() if not c.isdecimal() and c not in excluded_chars
    )


def grams(text: str | None, min_n: int = 3, max_n: int = 6) -> set[str]:
    if text is None or len(text) < max_n:
        return set()
    text = re.sub(r"\s{2,}", " ", text.lower())
    return {
        text[i : i + n]
        for n in range(min_n, max_n + 1)
        for i in range(len(text) - n + 1)
    }


def terms(text: str | None) -> list[str]:
    return regex.findall(r"[\p{L}\p{N}_]{2,}", (text or "").lower())


def compute_idfs(texts: list[str | None], vocab_size: int = 50_000) -> dict[str, float]:
    term_counts = Counter(term for text in texts for term in terms(text))
    doc_freqs = Counter(term for text in texts for term in set(terms(text)))
    vocabulary = sorted(term_counts, key=lambda term: (-term_counts[term], term))[
        :vocab_size
    ]
    return {
        term: math.log((1 + len(texts)) / (1 + doc_freqs[term])) + 1
        for term in vocabulary
    }


def tfidf(text: str | None, idf: dict[str, float]) -> dict[str, float]:
    weights = {
        t: (1 + math.log(n)) * idf[t]
        for t, n in Counter(terms(text)).items()
        if t in idf
    }
    norm = math.hypot(*weights.values()) or 1
    return {term: value / norm for term, value in weights.items()}


def pad_code(code: str | None) -> str | None:
    return f"0{code}" if code is not None and len(code) == 4 else code


def pad_numeric_code(code: str) -> str:
    return pad_code(code) if re.fullmatch("[0-9]+", code) else code


def is_usable_code(code: str | None) -> bool:
    return bool(re.match("[0-9]", pad_code(code) or ""))


def _count_char_ngrams(text: str) -> Counter:
    words = regex.findall(r"\p{L}+", text.lower())
    return Counter(
        w[i : i + n] for w in words for n in (1, 2, 3) for i in range(len(w) - n + 1)
    )


class ReferenceDataset:
    """An in-memory copy of the standard tables in ``data_dir``."""

    def __init__(self, data_dir: str):
        self.lines = sorted(
            read_rows(data_dir, "company_urls"), key=lambda line: line["line_no"]
        )
        fetches = read_rows(data_dir, "fetches")
        fetches.sort(key=lambda fetch: (fetch["fetched_at"], fetch["fetch_id"]))
        self.bodies = {
            f["fetch_id"]: f["html"] for f in fetches if f["html"] is not None
        }
        self.pages = {
            f["url"]: f["html"] if f["status"] in (200, 304) else None for f in fetches
        }

        self._profiles = defaultdict(Counter)
        for sample in read_rows(data_dir, "language_samples"):
            if sample["lang"] is not None and sample["text"] is not None:
                self._profiles[sample["lang"]].update(
                    _count_char_ngrams(sample["text"])
                )
        self._known_grams = set().union(*self._profiles.values())

        entries = sorted(
            tuple(entry.values()) for entry in read_rows(data_dir, "term_lists")
        )
        self._boilerplate = [
            t for k, _, t in entries if k in ("cookie", "copyright", "script")
        ]

        self._model = defaultdict(lambda: defaultdict(dict))
        for row in read_rows(data_dir, "cascade_model"):
            self._model[row["kind"], row["node"]][row["target"]][row["term"]] = row[
                "weight"
            ]

    def language(self, html: str) -> str | None:
        ngram_counts = {
            g: n
            for g, n in _count_char_ngrams(Page(html).text).items()
            if g in self._known_grams
        }

        def log_likelihood(language: str) -> float:
            profile = self._profiles[language]
            total = profile.total() + len(self._known_grams)
            return sum(
                n * math.log((profile[ngram] + 1) / total)
                for ngram, n in ngram_counts.items()
            )

        return max(sorted(self._profiles), key=log_likelihood) if ngram_counts else None

    def outcome(self, url: str | None) -> tuple[str, str | None]:
        """Return the page selection outcome for ``url`` and the selected page's URL, if any."""
        url_match = re.match(r"([A-Za-z][A-Za-z0-9+.-]*)://([^/?#]*)", url or "")
        if not url_match:
            return "bad_url", None
        origin = f"{url_match[1].lower()}://{url_match[2]}/"
        if (homepage := self.pages.get(origin)) is None:
            return "no_page", None
        if (language := self.language(homepage)) is None:
            return "no_language", None
        if language in ("nl", "af"):
            return "home", origin
        if not (href := Page(homepage).dutch_link):
            return "no_alternate", None
        return (
            ("alternate_failed", None)
            if self.pages.get(href) is None
            else ("alternate", href)
        )

    def page_of(self, line: dict) -> str | None:
        return self.pages.get(self.outcome(line["url"])[1])

    def harvest(self, batch_size: int) -> list[tuple]:
        """Return ``line_no``, ``entity_id``, ``batch_id`` and ``html`` for each line."""
        keys = [
            (line["entity_id"], n // batch_size) for n, line in enumerate(self.lines)
        ]
        pages = zip(keys, map(self.page_of, self.lines))
        last_page_by_key = {key: page for key, page in pages if page is not None}
        return [
            (line["line_no"], *key, last_page_by_key.get(key))
            for line, key in zip(self.lines, keys)
        ]

    def company_pages(self) -> dict[int, tuple]:
        """Map each company to ``(line_no, html)`` for its last line that has a page."""
        page_by_company = {line["entity_id"]: (None, None) for line in self.lines}
        for line in self.lines:
            if (page := self.page_of(line)) is not None:
                page_by_company[line["entity_id"]] = line["line_no"], page
        return page_by_company

    def scrub(self, text: str) -> str:
        """Normalise ``text`` and remove boilerplate and noise."""
        text = normalise(text)
        for term in self._boilerplate:
            text = " ".join(text.split(f" {term} "))
        return re.sub(r"\s+(?:[A-Za-z]\s+)?", " ", text)

    def _scores(self, features: dict[str, float], node: str) -> dict[str, float]:
        coefficients = self._model["coef", node]
        return {
            target: intercept[""]
            + sum(v * coefficients[target].get(t, 0) for t, v in features.items())
            for target, intercept in sorted(self._model["intercept", node].items())
        }

    def predict(self, text: str | None) -> str:
        """Predict a code with the stored three-level model."""
        features = tfidf(text, self._model["idf", ""][""])
        code = ""
        for placeholder in ("X", "X", "XXX"):
            scores = self._scores(features, code)
            code += max(scores, key=scores.get, default=placeholder)
        return code

    def probability(self, text: str | None, code: str) -> float | None:
        """Return the product of the stored model's probabilities along the path to ``code``."""
        features = tfidf(text, self._model["idf", ""][""])
        joint_prob = 1.0
        for node, target in [
            ("", code[:1]),
            (code[:1], code[1:2]),
            (code[:2], code[2:]),
        ]:
            if scores := self._scores(features, node):
                if target not in scores:
                    return None
                joint_prob /= sum(
                    math.exp(score - scores[target]) for score in scores.values()
                )
        return joint_prob


load_reference_dataset = cache(ReferenceDataset)
