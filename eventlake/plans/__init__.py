"""Models and reports as pure DataFrame transformations."""
