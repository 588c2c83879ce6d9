"""Plant analytics as DataFrame transformations: flow, load, routes, failures and sensors."""
