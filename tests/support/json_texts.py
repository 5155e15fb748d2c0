"""Hypothesis strategies for JSON with duplicate or colliding keys and unusual numbers or whitespace."""

import json
import random

from hypothesis import strategies as st

_whitespace = st.sampled_from(["", "", "", " ", "\n\t"])
_strings = st.builds(
    json.dumps,
    st.text('ab^"\\:,[]{} 1.é\U0001f331', max_size=6),
    ensure_ascii=st.booleans(),
)
_numbers = st.from_regex(
    r"-?(0|[1-9][0-9]{0,19})(\.[0-9]{1,3})?([eE][+-]?[0-9]{1,2})?", fullmatch=True
)
_words = st.sampled_from(["true", "false", "null"])
_scalars = _strings | _numbers | _numbers.map(json.dumps) | _words


def _objects(values):
    keys = st.sampled_from(["a", "b", "a_b", "c", "0", "a_0", "", "A"])
    members = st.builds('"{}"{}:{}{}'.format, keys, _whitespace, _whitespace, values)
    return st.lists(members, max_size=5).map(lambda parts: "{" + ",".join(parts) + "}")


def _arrays(values):
    elements = st.builds("{}{}{}".format, _whitespace, values, _whitespace)
    return st.lists(elements, max_size=5).map(lambda parts: "[" + ",".join(parts) + "]")


_values = st.recursive(
    _scalars, lambda inner: _objects(inner) | _arrays(inner), max_leaves=6
)

json_texts = _objects(_values) | _values
array_texts = _arrays(_values) | _values


def corrupt_text(text: str, rng: random.Random) -> str:
    """Simulate malformed input by truncating the text, or deleting or inserting one character."""
    pos = rng.randint(0, len(text))
    extra_char = rng.choice('"\\,:[]{}0.e x')
    return rng.choice(
        [text[:pos], text[:pos] + text[pos + 1 :], text[:pos] + extra_char + text[pos:]]
    )
