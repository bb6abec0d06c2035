"""The subset of the CSS cascade that determines text visibility and layout.

Supports tag, class, id and attribute selectors with child and descendant combinators. Rules that
depend on anything else, such as hover state or viewport width, are ignored.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

from sectorsift.llm.html_tree import Element

_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_DECLARATION = re.compile(
    r"(?<![\w-])(display|visibility|white-space)\s*:\s*([a-z-]+)\s*+(!\s*important)?"
)
_SCREEN_MEDIA_RULE = re.compile(r"@media\s+(?:only\s+)?(?:all|screen)", re.IGNORECASE)
_SELECTOR_PART = re.compile(
    r"""(?P<child>\s*+>\s*)|(?P<descendant>\s+)|(?P<tag>[\w-]+|\*)|(?P<label>[.#][\w-]+)"""
    r"""|\[(?P<attribute>[\w-]+)(?:=["']?(?P<value>[^]["']*)["']?)?]|(?P<unknown>.)"""
)
_INLINE_PRIORITY = (math.inf, 0, 0), 0


class SelectorMatches(NamedTuple):
    """Bitmasks of the selector steps matched by an element, and by it or any of its ancestors."""

    own: int = 0
    so_far: int = 0


class _SelectorStep(NamedTuple):
    """A compound selector and the combinator, if any, that links it to the previous step."""

    number: int
    traits: frozenset[str]
    combinator: str | None
    declarations: list[tuple]


class StyleSheet:
    """A page's CSS rules, indexed by simple selector so that only candidate rules are checked.

    Elements are styled top-down, so matching never has to walk back up the tree.
    """

    def __init__(self, source: str):
        self._steps: dict[str, list[_SelectorStep]] = defaultdict(list)
        step_number = 0
        for selector, body in _parse_rules(source):
            compounds = _parse_compound_selectors(selector)
            priority = (
                _specificity(
                    [simple for _, compound in compounds for simple in compound]
                ),
                step_number,
            )
            for i, (combinator, compound) in enumerate(compounds, 1):
                declarations = (
                    _rank_declarations(body, priority) if i == len(compounds) else []
                )
                step = _SelectorStep(
                    step_number, frozenset(compound), combinator, declarations
                )
                self._steps[
                    max(compound, key=lambda simple: _specificity([simple]))
                ].append(step)
                step_number += 1

    def style(
        self, element: Element, parent: SelectorMatches
    ) -> tuple[dict[str, str], SelectorMatches]:
        """Return an element's CSS properties and the matches to pass as its children's ``parent``.

        Precedence is ``!important``, then inline styles, then specificity, then source order.
        """
        declarations, match_mask = [], 0
        selectors = _get_simple_selectors(element) if self._steps else ()
        for step in (
            step for selector in selectors for step in self._steps.get(selector, ())
        ):
            ancestor_mask = parent.own if step.combinator == "child" else parent.so_far
            if step.traits <= selectors and (
                not step.combinator or ancestor_mask >> (step.number - 1) & 1
            ):
                match_mask |= 1 << step.number
                declarations += step.declarations
        if inline := element.attributes.get("style"):
            declarations += _rank_declarations(
                _DECLARATION.findall(inline.lower()), _INLINE_PRIORITY
            )

        style = _get_default_style(element)
        for *_, name, value in sorted(declarations):
            style[name] = value
        return style, (
            SelectorMatches(match_mask, parent.so_far | match_mask)
            if match_mask or parent.own
            else parent
        )


def _get_default_style(element: Element) -> dict[str, str]:
    style, attributes = {}, element.attributes
    if "hidden" in attributes or (element.tag == "dialog" and "open" not in attributes):
        style["display"] = "none"
    if element.tag in ("pre", "textarea"):
        style["white-space"] = "pre"
    return style


def _get_simple_selectors(element: Element) -> set[str]:
    """Return every simple selector that the element matches."""
    attributes = element.attributes
    selectors = {"*", element.tag, "#" + (attributes.get("id") or "")}
    selectors.update("." + name for name in (attributes.get("class") or "").split())
    for name, value in attributes.items():
        selectors.update((f"[{name}]", f"[{name}={value or ''}]"))
    return selectors


def _parse_rules(source: str) -> Iterator[tuple[str, list[tuple]]]:
    """Yield each selector that applies on all screens, along with its layout declarations."""
    conditions = []
    tokens = re.split(r"([{}])", _COMMENT.sub("", source))
    for before, brace, after in zip(tokens[::2], tokens[1::2], tokens[2::2]):
        if brace == "}":
            del conditions[-1:]
            continue
        prelude, applies = before.rpartition(";")[2].strip(), all(conditions[-1:])
        conditions.append(applies and _SCREEN_MEDIA_RULE.fullmatch(prelude))
        if applies and (body := _DECLARATION.findall(after.lower())):
            yield from (
                (selector.strip(), body) for selector in _split_selectors(prelude)
            )


def _split_selectors(prelude: str) -> Iterator[str]:
    """Split a selector list on commas, skipping fragments that start inside parentheses."""
    depth = 0
    for selector in prelude.split(","):
        if not depth:
            yield selector
        depth += selector.count("(") - selector.count(")")


def _parse_compound_selectors(selector: str) -> list[tuple[str | None, list[str]]]:
    """Parse a selector into compound selectors, outermost first, or ``[]`` if unsupported."""
    compounds = [(None, [])]
    for part in _SELECTOR_PART.finditer(selector):
        if part["unknown"]:
            return []
        if part["child"] or part["descendant"]:
            compounds.append((part.lastgroup, []))
        elif name := part["attribute"]:
            value = "" if part["value"] is None else "=" + part["value"]
            compounds[-1][1].append(f"[{name.lower()}{value}]")
        else:
            compounds[-1][1].append(part["label"] or part["tag"].lower())
    return compounds if all(compound for _, compound in compounds) else []


def _specificity(selectors: list[str]) -> tuple[int, int, int]:
    """Return CSS specificity as counts of (ids, classes and attributes, tags)."""
    prefixes = [selector[0] for selector in selectors if selector != "*"]
    n_ids, n_classes = prefixes.count("#"), prefixes.count(".") + prefixes.count("[")
    return n_ids, n_classes, len(prefixes) - n_ids - n_classes


def _rank_declarations(body: list[tuple], priority: tuple) -> list[tuple]:
    """Prefix each declaration with a sort key that puts the highest precedence last."""
    return [
        (bool(important), priority, i, name, value)
        for i, (name, value, important) in enumerate(body)
    ]
