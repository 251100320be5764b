"""DuckDB reference query that assigns each observation to the nearest fixed centroid."""

NEAREST_CENTROIDS = """
    SELECT id, latitude, longitude, (list_position(distances, list_min(distances)) - 1)::INT AS geo_cluster,
           list_min(distances) AS squared_distance
    FROM (SELECT *, [(latitude - centre[1]) ** 2 + (longitude - centre[2]) ** 2
                     FOR centre IN [[-23, -47], [-22.5, -43], [-19.5, -44], [-20, -40.5],
                                    [-13, -40], [-7, -36.5], [-16, -48.5], [-26.5, -49.5]]] AS distances
          FROM observations WHERE abs(latitude) <= 90 AND abs(longitude) <= 180)"""
