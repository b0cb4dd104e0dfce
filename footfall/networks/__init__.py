"""Updates, history and traffic coverage of the IP geolocation database."""
