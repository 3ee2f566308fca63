"""Four synthetic source tables, small enough to compute every expected report by hand."""

U1 = "u1@example.com"
U2 = "u2@example.com"
U3 = "u3@example.com"

TABLES = {
    "artists": [
        ("Ana", "pop", "80"),
        ("Beto", "pop", "50%"),
        ("Cora", "rock, indie", "60"),
        ("Cora", "rock, indie", "70"),
        ("Dani", None, "n/a"),
        ("Eli", "jazz", "10"),
        (None, "folk", "5"),
    ],
    "songs": [
        ("Sol", "Ana", "Uno", "90"),
        ("Sol", "Ana", "Dos", "70 pts"),
        ("Mar", "Ana", "Uno", "?"),
        ("Sol", "Beto", "Tres", "-40"),
        ("Luz", "Cora", None, "55.5"),
        ("Rio", "Dani", "Cuatro", "1.2.3"),
        ("Eco", "Fede", "Cinco", "20"),
        ("Voz", None, "Seis", "30"),
    ],
    "user_replays": [
        (U1, "Sol", "100"),
        (U1, "Mar", "3:00"),
        (U1, "Luz", "80s"),
        (U2, "Rio", None),
        (U2, "Rio", "none"),
        (U3, "Eco", "10"),
        (U3, None, "20"),
        (None, "Mar", "40"),
    ],
    "playlists": [
        (U1, "Gym", "10", "30.25"),
        (U1, "Gym", "20 songs", "1,000"),
        (U1, "Chill", None, "0.5"),
        (U2, None, "many", "long"),
    ],
}
