"""Translate CSS selectors to XPath 1.0 so that Spark can evaluate them.

Supports type, class, id and attribute selectors, the four combinators, and pseudo-classes that can
be evaluated from static HTML. Those that need browser state, such as ``:hover``, are unsupported.
"""

import re
from string import ascii_lowercase, ascii_uppercase

_QUOTED = r""""[^"]*"|'[^']*'"""
_SELECTOR_TOKEN = re.compile(
    rf"""\s*(?P<joint>[,>+~])\s* | (?P<space>\s+) | (?P<tag>\*|[A-Za-z][\w-]*)
    | \.(?P<class_name>[\w-]+) | \#(?P<id>[\w-]+)
    | \[\s*(?P<attribute>[A-Za-z_][\w-]*)\s*
      (?:(?P<test>[~^$*|]?=)\s*(?P<value>{_QUOTED}|[\w-]++)\s*(?P<flag>[iIsS])?\s*)?\]
    | :(?P<pseudo>[A-Za-z-]+)(?:\((?P<argument>(?:{_QUOTED}|[^()]|\([^()]*\))*+)\))?""",
    re.VERBOSE,
)
_COMBINATOR_STEPS = {
    ",": " | //*",
    " ": "//*",
    ">": "/*",
    "+": "/following-sibling::*[1]",
    "~": "/following-sibling::*",
}
_ATTRIBUTE_PREDICATES = {
    None: "{own}",
    "=": "{own}={value}",
    "*=": "contains({own},{value})",
    "^=": "starts-with({own},{value})",
    "$=": "substring({own},string-length({own})-string-length({value})+1)={value}",
    "~=": "contains(concat(' ',normalize-space({own}),' '),concat(' ',{value},' '))",
    "|=": "starts-with(concat({own},'-'),concat({value},'-'))",
}
_STATE_PREDICATES = {
    "root": "not(parent::*)",
    "empty": "not(node())",
    "checked": "@checked or @selected",
    "disabled": "@disabled",
    "link": "self::a and @href",
}
_POSITIONAL_PSEUDO_CLASS = re.compile(r"(first|last|only|nth|nth-last)-(child|of-type)")
_NTH_FORMULA = re.compile(r"(?:([+-]?)(\d*)(n))?([+-]?\d+)?")


class UnsupportedRuleError(ValueError):
    """Raised when a rule cannot be translated to XPath."""


def css_to_xpath(selector: str) -> str:
    """Convert a CSS selector to the equivalent XPath expression."""
    return "//*" + _build_xpath_steps(selector, _COMBINATOR_STEPS)


def build_attribute_predicate(
    name: str, operator: str | None, value: str = "", ignore_case: bool = False
) -> str:
    """Build the XPath predicate for the attribute selector ``[name<operator>value]``."""
    if "'" in value and '"' in value:
        raise UnsupportedRuleError(f"both kinds of quote in {value!r}")
    operands = f"@{name.lower()}", f'"{value}"' if "'" in value else f"'{value}'"
    if ignore_case:
        operands = [
            f"translate({operand},'{ascii_uppercase}','{ascii_lowercase}')"
            for operand in operands
        ]
    return f"[{_ATTRIBUTE_PREDICATES[operator].format(own=operands[0], value=operands[1])}]"


def _build_xpath_steps(selector: str, combinator_steps: dict[str, str]) -> str:
    if not selector.strip() or _SELECTOR_TOKEN.sub("", selector):
        raise UnsupportedRuleError(f"can't read {selector!r} as a CSS selector")
    steps, tag = [], None
    for token in _SELECTOR_TOKEN.finditer(selector.strip()):
        if combinator := token["joint"] or (token["space"] and " "):
            if combinator not in combinator_steps:
                raise UnsupportedRuleError(
                    f"{selector!r} must describe a single element here"
                )
            steps.append(combinator_steps[combinator])
            tag = None
        elif token["tag"] and token["tag"] != "*":
            tag = token["tag"].lower()
            steps.append(f"[self::{tag}]")
        elif not token["tag"]:
            steps.append(_build_predicate(token, tag))
    return "".join(steps)


def _build_predicate(token: re.Match, tag: str | None) -> str:
    if token["class_name"]:
        return build_attribute_predicate("class", "~=", token["class_name"])
    if token["id"]:
        return build_attribute_predicate("id", "=", token["id"])
    if token["pseudo"]:
        return f"[{_build_pseudo_class_predicate(token['pseudo'].lower(), token['argument'] or '', tag)}]"
    value = token["value"] or ""
    unquoted = value[1:-1] if value.startswith(("'", '"')) else value
    return build_attribute_predicate(
        token["attribute"], token["test"], unquoted, token["flag"] in ("i", "I")
    )


def _build_pseudo_class_predicate(name: str, argument: str, tag: str | None) -> str:
    if name in _STATE_PREDICATES:
        return _STATE_PREDICATES[name]
    if name in ("is", "where", "not"):
        any_of = "self::*" + _build_xpath_steps(argument, {",": " or self::*"})
        return f"not({any_of})" if name == "not" else any_of
    if name == "has":
        prefix = "." if argument.lstrip().startswith((">", "+", "~")) else ".//*"
        return prefix + _build_xpath_steps(
            argument,
            {combinator: _COMBINATOR_STEPS[combinator] for combinator in " >+~"},
        )
    position = _POSITIONAL_PSEUDO_CLASS.fullmatch(name)
    if not position or (position[2] == "of-type" and not tag):
        raise UnsupportedRuleError(f"the page's source doesn't decide :{name} here")
    sibling_tag = "*" if position[2] == "child" else tag
    preceding, following = (
        f"count({axis}-sibling::{sibling_tag})" for axis in ("preceding", "following")
    )
    if position[1].startswith("nth"):
        return _build_nth_predicate(
            preceding if position[1] == "nth" else following, argument
        )
    return {"first": preceding, "last": following, "only": f"{preceding}+{following}"}[
        position[1]
    ] + "=0"


def _build_nth_predicate(sibling_count: str, formula: str) -> str:
    """Build a predicate testing that ``sibling_count + 1`` equals ``an+b`` for some ``n >= 0``."""
    formula = "".join(formula.lower().split())
    match = _NTH_FORMULA.fullmatch({"odd": "2n+1", "even": "2n"}.get(formula, formula))
    if not formula or not match:
        raise UnsupportedRuleError(f"can't read {formula!r} as a position")
    sign, step, has_n, offset = match.groups()
    distance = f"({sibling_count} + 1 - ({int(offset or 0)}))"
    if not has_n or int(step or 1) == 0:
        return f"{distance}=0"
    return (
        f"{distance} mod {step or 1}=0 and {distance}{'<=' if sign == '-' else '>='}0"
    )
