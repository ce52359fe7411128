"""DataFrame -> DataFrame transformations of the flight feed and the KPI tables."""
