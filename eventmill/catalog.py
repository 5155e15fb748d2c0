"""Registry of all commands and plans, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from eventmill.commands import loads, streams, tables
from eventmill.plans import estimates, events, feeds, profiles, reports, uploads


def _collect_public_functions(*modules: ModuleType) -> dict[str, Callable]:
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function) and function.__module__ == module.__name__
        if not name.startswith("_")
    }


COMMANDS = _collect_public_functions(streams, loads, tables)
PLANS = _collect_public_functions(uploads, feeds, profiles, events, reports, estimates)
