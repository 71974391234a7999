"""Physical-plan choices the optimizer cannot make on its own."""
