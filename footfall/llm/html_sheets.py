"""Resolve which elements are hidden by a page's embedded stylesheets.

Rules with a simple selector (a tag, class, id, or tag with a class or id) follow the CSS cascade.
All other rules depend on the element's context or on the device. To avoid dropping text that might
be visible, such a rule is applied if it shows an element and ignored if it hides one.
"""

import re
from collections.abc import Iterator

from footfall.llm.html_tree import Element

# CSS values that hide an element, by property.
_HIDDEN_VALUES = {"display": ("none",), "visibility": ("hidden", "collapse")}

_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_UP_TO_BRACE = re.compile(r"([^{}]*)([{}]|\Z)")
_DECLARATION = re.compile(
    r"(?<![\w-])(display|visibility)\s*:\s*([\w-]+)\s*(!\s*important)?"
)
_SIMPLE_SELECTOR = re.compile(r"([\w-]*)([.#][\w-]+)?")
_CONDITION = re.compile(r"\[[^\[\]]*]|\([^()]*\)|:[\w-]*")
_MAX_SPECIFICITY = 1000

# (is_important, specificity, source order, value) of a declaration. The largest tuple takes precedence.
_CascadeEntry = tuple[bool, int, int, str]


def apply_stylesheets(body: Element) -> Element:
    """Inline the stylesheets' visibility rules into each element's ``style`` in place, and return ``body``."""
    cascade = _resolve_cascade(body)
    for element, _ in _iter_descendants(body) if cascade else ():
        qualifiers = [
            f".{class_name}"
            for class_name in (element.attributes.get("class") or "").split()
        ]
        qualifiers += ["", f"#{element.attributes.get('id') or ''}"]
        selectors = [
            tag + qualifier for tag in ("", element.tag) for qualifier in qualifiers
        ]
        for prop in _HIDDEN_VALUES:
            if matching := [
                cascade[selector, prop]
                for selector in selectors
                if (selector, prop) in cascade
            ]:
                _apply_declaration(element, prop, max(matching))
    return body


def _apply_declaration(element: Element, prop: str, entry: _CascadeEntry) -> None:
    """Merge a declaration into the inline style, overriding an existing value only if it is ``!important``.

    ``display`` values other than ``none`` are ignored, so the element keeps its tag's default layout.
    """
    is_important, _, _, value = entry
    if prop == "visibility" or value in _HIDDEN_VALUES[prop]:
        inline = element.attributes.get("style") or ""
        element.attributes["style"] = (
            f"{inline};{prop}:{value}" if is_important else f"{prop}:{value};{inline}"
        )


def _resolve_cascade(body: Element) -> dict[tuple[str, str], _CascadeEntry]:
    """Return the highest-precedence declaration for each simple selector and property."""
    cascade: dict[tuple[str, str], _CascadeEntry] = {}
    for source_order, (selectors, declarations, is_conditional) in enumerate(
        _iter_css_rules(body)
    ):
        properties = {
            prop: (value, bool(flag))
            for prop, value, flag in _DECLARATION.findall(declarations.lower())
        }
        for prop, (value, is_important) in properties.items():
            for selector in selectors.split(","):
                simple_match = _SIMPLE_SELECTOR.fullmatch(selector.strip() or "*")
                if simple_match and not is_conditional:
                    tag, qualifier = simple_match.groups("")
                    target, specificity = (
                        tag.lower() + qualifier,
                        bool(tag) + {"": 0, ".": 10, "#": 100}[qualifier[:1]],
                    )
                elif value not in _HIDDEN_VALUES[prop]:
                    target = _widened(selector)
                    specificity = _MAX_SPECIFICITY
                else:
                    continue
                entry = (is_important, specificity, source_order, value)
                cascade[target, prop] = max(entry, cascade.get((target, prop), entry))
    return cascade


def _widened(selector: str) -> str:
    """Return a simple selector that matches a superset of ``selector``. An empty result matches every element."""
    rightmost = re.split(r"[\s>+~]", _CONDITION.sub("*", selector.strip()))[-1]
    qualifier = re.search(r"[.#][\w-]+", rightmost)
    return (
        ""
        if "\\" in selector
        else qualifier[0] if qualifier else re.match(r"[\w-]*", rightmost)[0].lower()
    )


def _iter_css_rules(body: Element) -> Iterator[tuple[str, str, bool]]:
    """Yield each rule's selectors, declarations and whether it is conditional (nested, media-specific or inert)."""
    for element, is_inert in _iter_descendants(body):
        if element.tag != "style":
            continue
        is_conditional = is_inert or (
            element.attributes.get("media") or "all"
        ).lower() not in ("all", "screen")
        css = _COMMENT.sub(
            "", "".join(child for child in element.children if isinstance(child, str))
        )
        selector_stack = []
        for text, brace in _UP_TO_BRACE.findall(css):
            if brace == "{":
                selector_stack.append(text.rpartition(";")[2])
            elif selector_stack:
                yield selector_stack.pop(), text, is_conditional or bool(selector_stack)


def _iter_descendants(body: Element) -> Iterator[tuple[Element, bool]]:
    """Yield ``(element, is_inert)`` in document order. Elements inside ``<template>`` or ``<noscript>`` are inert."""
    stack = [(body, False)]
    while stack:
        element, is_inert = stack.pop()
        yield element, is_inert
        is_inert |= element.tag in ("template", "noscript")
        stack += [
            (child, is_inert)
            for child in reversed(element.children)
            if isinstance(child, Element)
        ]
