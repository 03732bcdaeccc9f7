"""Python workers of the test session import the library from this checkout."""

import os
from pathlib import Path

root = str(Path(__file__).resolve().parents[2])
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [root, os.environ.get("PYTHONPATH")]))
