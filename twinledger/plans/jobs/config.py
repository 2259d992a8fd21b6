"""JSON configuration for a single job run."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

from twinledger.errors import ConfigError
from twinledger.operators.comparison import Parameters
from twinledger.sources.reports import escaped

PRESENCE_MODULE = "mvp1"
VALUE_MODULE = "mvp2"

COMMON_SETTINGS = ("module", "input.left", "input.right", "output.output_path")
VALUE_SETTINGS = ("parameters", "difference_calculation_parameters", "separate_store")


@dataclass(frozen=True)
class JobConfig:
    """A complete job configuration.

    ``parameters`` is None for the presence job, the only job that supports ``as_recorded``.
    ``output_names`` holds the other settings under ``output``, each of which names an output.
    """

    left: str
    right: str
    output_path: str
    parameters: Parameters | None = None
    as_recorded: bool = False
    output_names: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def from_json(cls, text: str) -> "JobConfig":
        """Parse a configuration, raising ``ConfigError`` on the first validation error.

        Any module other than the presence module runs the value job, for backward compatibility.
        Differences are computed only if ``separate_store`` is the string ``"True"``.
        """
        try:
            settings = json.loads(text)
        except json.JSONDecodeError as error:
            raise ConfigError(
                f"the configuration is not valid JSON: {error}"
            ) from error
        if not isinstance(settings, dict):
            raise ConfigError("the configuration is not a JSON object")

        module, left, right, output_path = (
            _get_string(settings, name) for name in COMMON_SETTINGS
        )
        output_names = _parse_output_names(settings["output"])
        if module == PRESENCE_MODULE:
            return cls(left, right, output_path, output_names=output_names)
        parameter_names = _get_strings(settings, "parameters")
        difference_parameters = _get_strings(
            settings, "difference_calculation_parameters"
        )
        if _get_string(settings, "separate_store") != "True":
            difference_parameters = ()
        return cls(
            left,
            right,
            output_path,
            Parameters(parameter_names, difference_parameters),
            output_names=output_names,
        )

    @property
    def job(self) -> str:
        """The job type: ``presence`` or ``value``."""
        return "presence" if self.parameters is None else "value"

    @property
    def output_steps(self) -> tuple[str, ...]:
        """The segments of ``output_path``, escaped to prevent path traversal and glob expansion."""
        segments = [
            segment
            for segment in self.output_path.split("/")
            if segment not in ("", ".")
        ]
        return tuple(map(escaped, segments))

    def output_dir(self, base_dir: str) -> str:
        """Resolve ``output_path`` under ``base_dir``; the result always stays inside that folder."""
        return "/".join([base_dir.rstrip("/"), *self.output_steps])


def _parse_output_names(output: dict[str, Any]) -> dict[str, str]:
    names = {
        key: name
        for key, name in output.items()
        if key != "output_path" and name is not None
    }
    for key, name in names.items():
        if not isinstance(name, str):
            raise ConfigError(f"the setting output.{key} must be a text")
    return names


def _get_setting(settings: dict[str, Any], dotted_name: str) -> Any:
    value = settings
    for name in dotted_name.split("."):
        value = value.get(name) if isinstance(value, dict) else None
    if value is None:
        raise ConfigError(f"the setting {dotted_name} is missing")
    return value


def _get_string(settings: dict[str, Any], name: str) -> str:
    value = _get_setting(settings, name)
    if not isinstance(value, str):
        raise ConfigError(f"the setting {name} must be a text")
    return value


def _get_strings(settings: dict[str, Any], name: str) -> tuple[str, ...]:
    values = _get_setting(settings, name)
    if not isinstance(values, list) or not all(
        isinstance(value, str) for value in values
    ):
        raise ConfigError(f"the setting {name} must be a list of column names")
    return tuple(values)
