"""Spark's Python workers must find the library, wherever the tests are started."""

import os
from pathlib import Path

REPO = str(Path(__file__).resolve().parents[2])
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [REPO, os.environ.get("PYTHONPATH")]))
