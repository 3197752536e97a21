"""DataFrame -> DataFrame operators: parsing, geolocation, reports and analyses."""
