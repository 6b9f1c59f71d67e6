"""Pipelines for employees, departments, projects and project assignments."""
