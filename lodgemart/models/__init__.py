"""Star schema models as DataFrame transformations: staging, business logic, dimensions and facts."""
