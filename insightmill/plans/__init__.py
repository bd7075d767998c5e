"""The batch jobs of the service: detect, plan, build, export, load and serve."""
