"""Ranges and thresholds of the crash diagnostics, in one frozen place.

All ranges are inclusive offsets in milliseconds from the first impact ``t0``
(``dt = ts - t0``).  The defaults are the production rules; pass a modified
copy (``dataclasses.replace``) to experiment without touching the code.
"""

from __future__ import annotations

from dataclasses import dataclass

Range = tuple[int, int]


@dataclass(frozen=True)
class CrashConfig:
    # Marker the telemetry uses for "no reading".
    sentinel: float = -10000.0

    # Episode: telemetry kept around each first impact.
    episode: Range = (-600_000, 60_000)
    # Driving-style look-back.
    style: Range = (-600_000, 0)
    # Fault codes read before / after the impact.
    dtc_pre: Range = (-30_000, -5_000)
    dtc_post: Range = (-3_500, 10_000)
    # Driver-assist warning flags (collision warning, emergency braking).
    assist_flags: Range = (-20_000, 0)
    # Pre-crash extremes, pre-crash tires, model used for pre-crash faults.
    pre_window: Range = (-10_000, -900)
    # Last-samples snapshot, vehicle facts, impact direction, assist runs.
    snapshot: Range = (-10_000, 0)
    # Around-impact checks: hazard lights, insulation, motor discharge.
    around: Range = (-3_000, 3_000)
    # Post-crash checks: windows, high voltage, post tires, post model.
    post_window: Range = (-3_500, 10_000)
    # Doors and driver exit.
    doors: Range = (0, 60_000)

    # Driving style thresholds.
    speed_jump: float = 20.0
    min_speed_jumps: int = 2
    max_speed: float = 175.0
    max_brake: float = 80.0
    max_accelerator: float = 80.0
    max_lateral: float = 0.4
    max_longitudinal: float = 0.8
    aggressive_conditions: int = 3

    # Impact direction.
    peak_frames_before: int = 5
    min_impact_magnitude: float = 0.1

    # Pre-crash snapshot sample counts and pedal tolerance.
    motion_samples: int = 3
    pedal_samples: int = 10
    pedal_tolerance: float = 0.01
    standstill_speed: float = 1.0

    # Tires (kPa) and the frames dropped at the end of each tire range.
    tire_min: float = 228.0
    tire_max: float = 440.0
    tire_trailing_frames: int = 3

    # Post-crash safety checks.
    window_open_min: float = 20.0
    hazard_state: int = 3
    insulation_min: float = 450.0
    hv_off_states: tuple[int, ...] = (0, 3)
    discharge_mark: str = "9"


DEFAULT_CONFIG = CrashConfig()
