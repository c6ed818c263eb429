"""Device health monitoring and traffic pattern analysis."""
