"""Find a ready-made job by name across the job modules."""

import importlib

MODULES = [
    "tidemark.jobs.extraction",
    "tidemark.jobs.transforms",
    "tidemark.jobs.staging",
    "tidemark.jobs.merging",
    "tidemark.jobs.history",
    "tidemark.jobs.sales",
    "tidemark.jobs.quality",
    "tidemark.jobs.streams",
]


def find_job(name):
    for mod in MODULES:
        try:
            module = importlib.import_module(mod)
        except ModuleNotFoundError:
            continue
        fn = getattr(module, name, None)
        if callable(fn) and getattr(fn, "__module__", None) == mod:
            return fn
    raise LookupError(name)
