"""Single-pass approximate profiling. Each task shuffles a bounded-size summary instead of its rows."""
