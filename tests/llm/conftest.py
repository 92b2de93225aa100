from hypothesis import HealthCheck, settings

# Generate examples deterministically, and disable time limits since Spark keeps the machine busy.
settings.register_profile(
    "repeatable",
    derandomize=True,
    deadline=None,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("repeatable")
