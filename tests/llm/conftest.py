import os
from pathlib import Path

# Python workers start with this path, wherever the tests run from.
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [str(Path(__file__).resolve().parents[2]), os.environ.get("PYTHONPATH")]))
