"""Migration steps and the runner that executes them in order."""
