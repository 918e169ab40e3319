"""Every job that has reference SQL beside it returns the same rows as that SQL.

A job ``name`` in a plans module is paired with the module constant
``NAME_SQL``.  Both run over the same Parquet tables: the small scale and the
copy with nulls, NaN, repeated rows and repeated keys.
"""

from __future__ import annotations

import importlib
import pkgutil

import pytest

import cumulus.plans
from compare import assert_same, duck


def _pairs():
    out = []
    for info in pkgutil.iter_modules(cumulus.plans.__path__):
        mod = importlib.import_module(f"cumulus.plans.{info.name}")
        for attr in dir(mod):
            if attr.endswith("_SQL") and isinstance(getattr(mod, attr), str):
                fn = getattr(mod, attr[: -len("_SQL")].lower(), None)
                if callable(fn) and getattr(fn, "__module__", None) == mod.__name__:
                    out.append((info.name, attr[: -len("_SQL")].lower()))
    return sorted(out)


PAIRS = _pairs()


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,name", PAIRS, ids=[f"{m}.{n}" for m, n in PAIRS])
def test_matches_sql(spark, data_root_dir, dataset, module, name):
    mod = importlib.import_module(f"cumulus.plans.{module}")
    folder = f"{data_root_dir}/{dataset}"
    df = getattr(mod, name)(spark, folder)
    assert_same(df, duck(folder), getattr(mod, f"{name.upper()}_SQL"), digits=6)
