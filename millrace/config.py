"""Plant configuration, loaded from a TOML file.

``${NAME}`` in a string value expands to that environment variable, keeping secrets out of the file.
See ``examples/plant.toml`` for all settings.
"""

from __future__ import annotations

import os
import re
import tomllib
from collections.abc import Mapping
from pathlib import Path
from typing import Any


class ConfigError(ValueError):
    """Raised when configuration required by a job is missing or invalid."""


def load_settings(path: str | Path) -> dict[str, Any]:
    """Load a TOML file and expand its environment variable references."""
    try:
        return _expand_env_vars(tomllib.loads(Path(path).read_text(encoding="utf-8")))
    except (OSError, tomllib.TOMLDecodeError) as error:
        raise ConfigError(f"cannot read {path}: {error}") from error


def spark_settings(settings: Mapping[str, Any]) -> dict[str, str]:
    """Return the Spark session config, including object store endpoints and credentials."""
    storage = {
        f"spark.hadoop.{name}": value
        for name, value in settings.get("storage", {}).items()
    }
    return {**storage, **settings.get("spark", {})}


def _expand_env_vars(value: Any) -> Any:
    if isinstance(value, dict):
        return {name: _expand_env_vars(item) for name, item in value.items()}
    if isinstance(value, str):
        return re.sub(r"\$\{(\w+)\}", lambda match: _get_env_var(match[1]), value)
    return value


def _get_env_var(name: str) -> str:
    if name not in os.environ:
        raise ConfigError(f"the environment variable {name} is not set")
    return os.environ[name]
