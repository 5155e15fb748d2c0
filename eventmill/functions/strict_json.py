"""The standard library's JSON decoder, configured for use in Python workers."""

import json
import sys
from collections.abc import Iterator
from contextlib import contextmanager
from json.scanner import py_make_scanner


class StrictDecoder(json.JSONDecoder):
    """Rejects NaN and Infinity, has no depth limit, and returns numbers as source text in bytes."""

    def __init__(self, **hooks):
        super().__init__(
            parse_int=str.encode,
            parse_float=str.encode,
            parse_constant=_reject_constant,
            **hooks,
        )

    def raw_decode(self, s: str, idx: int = 0) -> tuple[object, int]:
        """Decode the value starting at ``idx`` and return it with its end index."""
        try:
            return super().raw_decode(s, idx)
        except RecursionError:
            # The C scanner is limited by the C stack. Fall back to the slower Python scanner,
            # whose recursion limit can be raised.
            c_scanner, self.scan_once = self.scan_once, py_make_scanner(self)
            try:
                with any_depth():
                    return super().raw_decode(s, idx)
            finally:
                self.scan_once = c_scanner


@contextmanager
def any_depth() -> Iterator[None]:
    """Temporarily raise the recursion limit to handle deeply nested documents."""
    original_limit = sys.getrecursionlimit()
    sys.setrecursionlimit(2**31 - 1)
    try:
        yield
    finally:
        sys.setrecursionlimit(original_limit)


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")
