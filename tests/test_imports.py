"""Every module imports without a running Spark session."""

import os
import subprocess
import sys

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
MODULES = [
    "hitlog.functions.grammar", "hitlog.functions.values", "hitlog.functions.urls",
    "hitlog.sources.tables", "hitlog.sinks.catalog", "hitlog.operators.parse", "hitlog.operators.clean",
    "hitlog.operators.sessions", "hitlog.operators.ranks", "hitlog.operators.sketches",
    "hitlog.operators.pagerank", "hitlog.operators.classify", "hitlog.plans.gold", "hitlog.plans.traffic",
    "hitlog.plans.lines", "hitlog.plans.layers", "hitlog.streaming.ingest", "hitlog.sinks.slices", "hitlog.jobs.core",
    "hitlog.jobs.reports", "hitlog.jobs.estimates", "hitlog.jobs.models", "hitlog.jobs.streams",
    "hitlog.__main__",
]


def test_modules_import_without_a_session():
    code = "import importlib\nfor m in %r:\n    importlib.import_module(m)\nprint('ok')" % MODULES
    out = subprocess.run([sys.executable, "-c", code], cwd=ROOT, capture_output=True, text=True, timeout=120)
    assert out.returncode == 0, out.stderr
    assert out.stdout.strip() == "ok"
