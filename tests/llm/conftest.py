from hypothesis import HealthCheck, settings

# Property tests check results, not speed. Cold imports or Spark load make timings unpredictable.
settings.register_profile(
    "untimed", deadline=None, suppress_health_check=[HealthCheck.too_slow]
)
settings.load_profile("untimed")
