"""CSS cascade over embedded style sheets and inline styles, for the properties that affect text.

Supported selectors are a tag, a class, an id, or a tag with one class or id. Other selectors and
conditional rules, such as those under ``@media``, are not evaluated. Such a rule never hides text,
and prevents the style sheets from hiding an element that it might reveal.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from itertools import count

# The supported CSS properties, each mapped to the values that hide text.
HIDDEN_VALUES_BY_PROPERTY = {
    "display": ("none",),
    "text-align": (),
    "visibility": ("hidden", "collapse"),
    "white-space": (),
}

_TAG, _CLASS, _ID, _INLINE = 1, 2, 4, 8

_COMMENT_OR_STRING = re.compile(
    r"""/\*.*?(?:\*/|\Z)|"[^"\n]*+"?|'[^'\n]*+'?""", re.DOTALL
)
_UP_TO_BRACE = re.compile(r"([^{}]*+)([{}]|\Z)")
_SIMPLE_SELECTOR = re.compile(r"([\w-]*+)([.#][\w-]++)?")
_COMBINATOR = re.compile(r"[\s>+~]")
_NAME = re.compile(r"(?:^|[.#])[\w-]++")


def _parse_declarations(block: str) -> Iterator[tuple[str, str, bool]]:
    """Yield ``(name, value, is_important)`` for properties in :data:`HIDDEN_VALUES_BY_PROPERTY`."""
    for declaration in block.lower().split(";"):
        name, _, value = declaration.partition(":")
        if (name := name.strip()) in HIDDEN_VALUES_BY_PROPERTY:
            value, is_important, _ = value.partition("!")
            yield name, value.strip(), bool(is_important)


class StyleSheet:
    """The rules from all of a page's style sheets, indexed by selector."""

    def __init__(self):
        # Maps selector -> property -> (*priority, value) of the winning declaration.
        self._rules = defaultdict(dict)
        self._may_reveal = set()
        self._order = count()

    def add(self, css: str, is_conditional: bool = False) -> None:
        """Parse and add the next style sheet. Accepts any string and runs in linear time."""
        preludes = []
        for text, brace in _UP_TO_BRACE.findall(_COMMENT_OR_STRING.sub(" ", css)):
            if brace == "{":
                preludes.append(text.rpartition(";")[2])
            elif preludes:
                selectors = preludes.pop().split(",")
                by_importance = sorted(
                    _parse_declarations(text), key=lambda declaration: declaration[2]
                )
                for declaration in {decl[0]: decl for decl in by_importance}.values():
                    for selector in map(str.strip, selectors):
                        self._add_rule(
                            selector, *declaration, is_conditional or bool(preludes)
                        )

    def _add_rule(
        self,
        selector: str,
        name: str,
        value: str,
        is_important: bool,
        is_conditional: bool,
    ) -> None:
        if not is_conditional and (match := _SIMPLE_SELECTOR.fullmatch(selector)):
            tag, qualifier = match.groups("")
            specificity = (
                _TAG * bool(tag) + {"": 0, ".": _CLASS, "#": _ID}[qualifier[:1]]
            )
            rules = self._rules[tag.lower() + qualifier]
            candidate = is_important, specificity, next(self._order), value
            rules[name] = max(rules.get(name, candidate), candidate)
        elif value not in HIDDEN_VALUES_BY_PROPERTY[name]:
            subject = _COMBINATOR.split(selector)[-1]
            self._may_reveal.update((part, name) for part in _NAME.findall(subject))

    def style_of(self, tag: str, attributes: Mapping[str, str]) -> dict[str, str]:
        """Resolve an element's style by importance, then specificity, then source order."""
        declarations = [
            (is_important, _INLINE, order, value, name)
            for order, (name, value, is_important) in enumerate(
                _parse_declarations(attributes["style"])
                if "style" in attributes
                else ()
            )
        ]
        if self._rules:
            declarations += self._fitting(tag, attributes)
        return {name: value for *_, value, name in sorted(declarations)}

    def _fitting(self, tag: str, attributes: Mapping[str, str]) -> Iterator[tuple]:
        qualifiers = [f".{name}" for name in attributes.get("class", "").split()]
        qualifiers.append(f"#{attributes.get('id', '')}")
        selectors = [tag, *qualifiers, *(tag + qualifier for qualifier in qualifiers)]
        ambiguous = {
            name
            for name in HIDDEN_VALUES_BY_PROPERTY
            for s in selectors
            if (s, name) in self._may_reveal
        }
        for selector in selectors:
            for name, (*priority, value) in self._rules.get(selector, {}).items():
                if not (name in ambiguous and value in HIDDEN_VALUES_BY_PROPERTY[name]):
                    yield *priority, value, name
